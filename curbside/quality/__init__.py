"""Data quality: clean landed records, validate each load and audit the stored table."""
