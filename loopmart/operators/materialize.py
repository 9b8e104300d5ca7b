"""Materialize intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine falls back to a temporary folder when the setting is unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="loopmart-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a flat lookup table and add a broadcast hint if it fits within ``limit_bytes``.

    Spark cannot estimate the size of an aggregate of a large table, and by the time adaptive query
    execution knows it, the large side of the join has been shuffled. A table above the limit gets
    no hint and uses a regular shuffle join, where Spark splits skewed partitions.
    """
    checkpointed = checkpoint(rows)
    return (
        F.broadcast(checkpointed)
        if estimate_total_bytes(checkpointed) <= limit_bytes
        else checkpointed
    )


def estimate_total_bytes(*dfs: DataFrame) -> int:
    """Eagerly scan flat DataFrames to estimate their combined in-memory size in bytes."""
    row_sizes = reduce(
        DataFrame.union, [df.select(estimate_row_bytes(df).alias("size")) for df in dfs]
    )
    return row_sizes.select(F.sum("size")).first()[0] or 0


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row of a flat DataFrame."""
    string_cols = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    string_sizes = [F.zeroifnull(F.octet_length(name)) for name in string_cols]
    return sum(string_sizes, start=F.lit(_BYTES_PER_FIELD * len(rows.columns)))
