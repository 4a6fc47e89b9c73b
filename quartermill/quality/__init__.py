"""Data-quality jobs: quarantine tables, key and code audits, and time series checks."""
