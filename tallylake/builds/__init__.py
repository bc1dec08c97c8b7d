"""Artifacts from past warehouse builds: models, lineage and test results."""
