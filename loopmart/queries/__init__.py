"""Predefined jobs over a directory of Parquet input tables, each a function of (spark, data_dir).

Jobs that persist tables write them to a new directory under ``spark.checkpoint.dir`` and read their
results back from it. The ``sql`` directory holds independent DuckDB reference implementations.
"""
