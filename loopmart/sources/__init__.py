"""Readers and writers for landed text files, stored Parquet tables and input tables."""
