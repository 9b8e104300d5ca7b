"""Reduce rows by key and repartition them for a date-partitioned write in a single shuffle.

Cumulative row counts assign each date a contiguous range of positions, and the full range is split
evenly across tasks. A key's hash determines its offset within its date. Small dates share a task, a
hot date or station is spread over many, and all rows with the same key stay in one partition.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.fixed_point import divide_truncate
from loopmart.sources.tables import PartitionedTable, literal_table

Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]

MIN_ROWS_PER_TASK = 20_000
# A task buffers its rows in two sorts at once, at about 250 bytes per row in each.
MAX_ROWS_PER_TASK = 1_000_000

# A key is skewed if its duplicates add more than this fraction to a task's row count.
MAX_SKEW_RATIO = 0.25

# Hash buckets per date for skew detection. A hot key shows up as a bucket above the mean size.
_BUCKETS = 64

# Rows per task is passed as a column. A literal would force the scan to be recompiled per batch.
_PLACEMENT_SCHEMA = {
    "_day": "int",
    "_start": "bigint",
    "_length": "bigint",
    "_per_task": "bigint",
}


class DateSize(NamedTuple):
    """A date's row count and the estimated excess rows that a hot key would add to its task."""

    day: date
    length: int
    overload: float


def compute_date_sizes(
    df: DataFrame, keys: Sequence[str], date_col: str, weight: Column, *group_cols: str
) -> DataFrame:
    """Compute the ``DateSize`` fields for each date, counting each row ``weight`` times."""
    return (
        df.groupBy(*group_cols, date_col, F.pmod(F.xxhash64(*keys), _BUCKETS))
        .agg(F.sum(weight).alias("size"))
        .groupBy(*group_cols, date_col)
        .agg(
            F.expr("sum(size) AS length"),
            F.expr(f"max(size) - sum(size) / {_BUCKETS} AS overload"),
        )
    )


def reduce_by_date(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    reduce_fn: Reduction,
    sizes: Sequence[DateSize] | None = None,
) -> DataFrame:
    """Return ``reduce_fn(df, keys)``, partitioned so that each task holds only a few dates.

    ``date_col`` must be determined by the keys, non-null, and preserved by the reduction. ``sizes``
    must cover all dates; if omitted, it is computed eagerly. If a key is skewed, the rows are
    reduced first and repartitioned afterwards.
    """
    spark = df.sparkSession
    if sizes is None:
        sizes = [
            DateSize(*row)
            for row in compute_date_sizes(df, keys, date_col, F.lit(1)).collect()
        ]
    sizes = sorted(sizes)
    *offsets, total_rows = accumulate((size.length for size in sizes), initial=0)
    rows_per_task = _rows_per_task(spark, total_rows)
    placements = [
        ((size.day - date(1970, 1, 1)).days, offset, size.length, rows_per_task)
        for size, offset in zip(sizes, offsets)
    ]

    def repartition_by_date(input_df: DataFrame) -> DataFrame:
        position = F.col("_start") + F.pmod(F.xxhash64(*keys), "_length")
        return (
            input_df.withColumn("_day", F.unix_date(date_col))
            # Safe to broadcast: one row per date, already collected to the driver.
            .join(
                F.broadcast(literal_table(spark, placements, _PLACEMENT_SCHEMA)), "_day"
            )
            .withColumn(
                "_task", divide_truncate(position, F.col("_per_task")).cast("int")
            )
            .drop(*_PLACEMENT_SCHEMA)
            .repartitionById(max(1, math.ceil(total_rows / rows_per_task)), "_task")
        )

    if all(size.overload <= MAX_SKEW_RATIO * rows_per_task for size in sizes):
        return reduce_fn(repartition_by_date(df), [*keys, "_task"]).drop("_task")
    return repartition_by_date(reduce_fn(df, keys)).drop("_task")


def merge_by_date(
    table: PartitionedTable,
    new_df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Reduction,
    sizes: Sequence[DateSize] | None = None,
) -> DataFrame:
    """Apply ``reduce_by_date`` to the union of new rows and the table's rows for the same dates.

    The table is partitioned by date and has one row per key, so only the new rows can have a hot
    key. Their ``sizes`` determine which partitions to read; existing rows only need a row count.
    """
    [date_col] = table.partition_by
    if sizes is None:
        sizes = [
            DateSize(*row)
            for row in compute_date_sizes(new_df, keys, date_col, F.lit(1)).collect()
        ]
    existing_df = table.read_partitions(size.day for size in sizes)
    existing_counts = dict(existing_df.groupBy(date_col).count().collect())
    sizes = [
        size._replace(length=size.length + existing_counts.get(size.day, 0))
        for size in sizes
    ]
    combined_df = existing_df.unionByName(new_df, allowMissingColumns=True)
    return reduce_by_date(combined_df, keys, date_col, reduce_fn, sizes)


def group_dates_by_size[T](
    spark: SparkSession, row_counts: Mapping[T, int], max_rows: int | None = None
) -> list[list[T]]:
    """Split sorted dates into groups of at most ``max_rows`` rows (default: a full task per core).

    Spark splits scans by bytes, so highly compressed files can give a task more rows than it can
    sort in memory. File-to-file writes therefore process one group at a time.
    A date that exceeds the limit gets its own group.
    """
    if max_rows is None:
        max_rows = spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK
    groups, group_size = [], 0
    for day, row_count in sorted(row_counts.items()):
        if not groups or group_size + row_count > max_rows:
            groups.append([])
            group_size = 0
        groups[-1].append(day)
        group_size += row_count
    return groups


def compute_task_count(spark: SparkSession, total_rows: int) -> int:
    """Return the smallest multiple of the core count that lets every task sort in memory."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_rows / (cores * MAX_ROWS_PER_TASK)))


def _rows_per_task(spark: SparkSession, total_rows: int) -> int:
    return max(
        MIN_ROWS_PER_TASK, math.ceil(total_rows / compute_task_count(spark, total_rows))
    )
