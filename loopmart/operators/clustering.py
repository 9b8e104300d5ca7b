"""Repartition once so that several downstream steps share a shuffle, unless the key is skewed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.operators.packing import compute_task_count

# A key is hot if it exceeds this row count, or this fraction of the average rows per core.
MAX_ROWS_PER_VALUE = 2_000_000
MAX_CORE_LOAD_FRACTION = 0.25


class SkewStats(NamedTuple):
    """The row count of the most frequent key value, and the total row count."""

    largest: int
    total: int


def measure_skew(df: DataFrame, key: str, weight: Column) -> SkewStats:
    """Eagerly compute skew statistics for ``key``, counting each row as ``weight`` rows."""
    key_counts = df.groupBy(key).agg(F.sum(weight).alias("rows"))
    return SkewStats(*key_counts.agg(F.max("rows"), F.sum("rows")).first())


def repartition_unless_skewed(
    df: DataFrame, key: str, stats: SkewStats | None = None
) -> DataFrame:
    """Repartition by ``key`` unless it is skewed. If omitted, ``stats`` is computed eagerly.

    Downstream aggregations and windows that include the key then need no further shuffle. If there
    is a hot key, ``df`` is returned unchanged. Each step then reduces the rows map-side before
    shuffling on its own finer-grained keys, which spreads the hot key across many tasks.

    Spark sizes tasks by compressed bytes, a poor proxy for the memory those steps need. When there
    are too many rows for one task per core, the partition count is based on the row count instead.
    """
    if stats is None:
        stats = measure_skew(df, key, F.lit(1))
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    skew_threshold = min(
        MAX_ROWS_PER_VALUE, MAX_CORE_LOAD_FRACTION * (stats.total or 0) / num_cores
    )
    if not stats.total or stats.largest > skew_threshold:
        return df
    num_tasks = compute_task_count(df.sparkSession, stats.total)
    return (
        df.repartition(num_tasks, key) if num_tasks > num_cores else df.repartition(key)
    )
