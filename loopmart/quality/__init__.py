"""Data quality checks and audits for loads, station records and detectors."""
