"""Data quality: declarative checks, acceptance thresholds, quarantine, key violations and secret scanning."""
