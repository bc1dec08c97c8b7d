"""Scalar expression helpers. Most return Spark SQL strings, usable in both catalog views and DataFrame code."""
