"""Compact and recluster table partitions that have been fragmented by appends.

The table has one partition column, such as the date, and is clustered by its first sort column,
such as the district, which is never null. A partition is well clustered if it has no more files
than its row count requires and their cluster key ranges do not overlap. This is determined from the
files alone, so an interrupted run leaves no state behind and the next run picks up the rest.
"""

import math
from collections import defaultdict
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.fixed_point import divide_truncate
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.operators.packing import MIN_ROWS_PER_TASK
from loopmart.sources.tables import PartitionedTable

ROWS_PER_FILE = 2_000_000

# Limits the temporary disk space a run needs and the work lost on failure.
PARTITIONS_PER_WRITE = 128

# A hot cluster is read in full for each output file it spans. Above this limit a shuffle is safer.
MAX_FILES_WITHOUT_SHUFFLE = 8

_HASH_RANGE = 2**30


class FileStats(NamedTuple):
    """The number and total size of a table's data files."""

    files: int = 0
    size_bytes: int = 0


class ReclusterResult(NamedTuple):
    """The rewritten and still pending partitions, with file stats before and after the run."""

    rewritten: list
    waiting: list
    before: FileStats
    after: FileStats


def recluster(
    table: PartitionedTable,
    max_partitions: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> ReclusterResult:
    """Rewrite poorly clustered partitions in descending partition order, without changing any rows.

    Set ``max_partitions`` to limit a run that has to fit between two loads.
    """
    table.recover()
    if table.read().isEmpty():
        return ReclusterResult([], [], FileStats(), FileStats())
    files_df = checkpoint(_scan_file_metadata(table))
    row_counts = dict(_find_unclustered_partitions(files_df, rows_per_file).collect())
    candidates = sorted(row_counts, reverse=True)
    selected = candidates[:max_partitions]
    for values in batched(selected, PARTITIONS_PER_WRITE):
        _rewrite_partitions(
            table, {value: row_counts[value] for value in values}, rows_per_file
        )
    before = _compute_file_stats(files_df)
    after = _compute_file_stats(_scan_file_metadata(table)) if selected else before
    return ReclusterResult(selected, candidates[len(selected) :], before, after)


def _scan_file_metadata(table: PartitionedTable) -> DataFrame:
    [partition_col], cluster_col = table.partition_by, table.sort_by[0]
    return (
        table.read()
        .groupBy(
            F.col(partition_col).alias("value"),
            "_metadata.file_name",
            "_metadata.file_size",
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(cluster_col).alias("low"),
            F.max(cluster_col).alias("high"),
        )
    )


def _compute_file_stats(files_df: DataFrame) -> FileStats:
    return FileStats(*files_df.agg(F.count("*"), F.sum("file_size")).first())


def _find_unclustered_partitions(files_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the value and row count of each partition that needs a rewrite."""
    previous_high = F.lag("high").over(
        Window.partitionBy("value").orderBy("low", "high")
    )
    return (
        files_df.withColumn("overlaps", F.col("low") < previous_high)
        .groupBy("value")
        .agg(
            F.sum("rows").alias("rows"),
            (F.count("*") > F.ceil(F.sum("rows") / rows_per_file)).alias(
                "is_scattered"
            ),
            F.bool_or("overlaps").alias("is_mixed"),
        )
        .filter("is_scattered OR is_mixed")
        .select("value", "rows")
    )


def _rewrite_partitions(
    table: PartitionedTable, row_counts: dict, rows_per_file: int
) -> None:
    """Rewrite each partition into files that cover consecutive ranges of the cluster key.

    A row's hash determines its position within its cluster, so a hot cluster spans several files.
    Only partitions that are too small for a dedicated task, or very large, are shuffled.
    """
    max_rows = MAX_FILES_WITHOUT_SHUFFLE * rows_per_file
    no_shuffle_values = [
        value
        for value, count in row_counts.items()
        if MIN_ROWS_PER_TASK <= count <= max_rows
    ]
    shuffle_counts = {
        value: count
        for value, count in row_counts.items()
        if value not in no_shuffle_values
    }
    # Spark runs a union in one task if every input has one partition. This empty input has none.
    null_cols = [
        F.lit(None).cast(sql_type).alias(name)
        for name, sql_type in table.schema.items()
    ]
    dfs = [table.spark.range(0).select(*null_cols)]
    if no_shuffle_values:
        dfs += _read_per_output_file(table, no_shuffle_values, rows_per_file)
    if shuffle_counts:
        dfs.append(_repartition_by_output_file(table, shuffle_counts, rows_per_file))
    table.replace_partitions(
        reduce(DataFrame.unionByName, dfs),
        arranged=True,
        partition_rows=max(row_counts.values()),
    )


def _read_per_output_file(
    table: PartitionedTable, partition_values: list, rows_per_file: int
) -> list[DataFrame]:
    """Return a single-task DataFrame per output file. Sorted inputs let each skip other clusters."""
    [partition_col], cluster_col = table.partition_by, F.col(table.sort_by[0])
    start, length = F.col("_start"), F.col("_length")
    file_indexes = F.sequence(
        *[
            divide_truncate(offset, rows_per_file)
            for offset in (start, start + length - 1)
        ]
    )
    boundaries_df = (
        _compute_cluster_offsets(table, table.read_partitions(partition_values))
        .withColumn("_file", F.explode(file_indexes))
        .withColumn("_share", (F.col("_file") * rows_per_file - start) / length)
        .filter("_file > 0 AND _share >= 0")
        .select(partition_col, cluster_col, F.floor(F.col("_share") * _HASH_RANGE))
    )
    row_hash = F.pmod(F.xxhash64(*table.sort_by), _HASH_RANGE)
    boundary_filters = defaultdict(list)
    for value, start_key, start_hash in sorted(boundaries_df.collect()):
        boundary_filters[value].append(
            (cluster_col > start_key)
            | ((cluster_col == start_key) & (row_hash >= start_hash))
        )
    file_dfs = []
    for value in partition_values:
        partition_df = table.read_partitions([value])
        for is_past_start, is_past_end in pairwise(
            [F.lit(True), *boundary_filters[value], F.lit(False)]
        ):
            file_dfs.append(
                partition_df.filter(is_past_start & ~is_past_end).coalesce(1)
            )
    return file_dfs


def _repartition_by_output_file(
    table: PartitionedTable, row_counts: dict, rows_per_file: int
) -> DataFrame:
    [partition_col], cluster_col = table.partition_by, table.sort_by[0]
    df = table.read_partitions(row_counts)
    parallelism = table.spark.sparkContext.defaultParallelism
    num_tasks = max(parallelism, math.ceil(sum(row_counts.values()) / rows_per_file))
    position = F.col("_start") + F.pmod(F.xxhash64(*table.sort_by), "_length")
    task_id = F.pmod(
        F.hash(partition_col) + divide_truncate(position, F.lit(rows_per_file)),
        num_tasks,
    ).cast("int")
    joined_df = df.join(
        broadcast_if_small(_compute_cluster_offsets(table, df)),
        [partition_col, cluster_col],
    )
    return (
        joined_df.withColumn("_task", task_id)
        .repartitionById(num_tasks, "_task")
        .select(*table.schema)
    )


def _compute_cluster_offsets(table: PartitionedTable, df: DataFrame) -> DataFrame:
    """Compute each cluster's row count (``_length``) and offset in its partition (``_start``)."""
    [partition_col], cluster_col = table.partition_by, table.sort_by[0]
    running_total = F.sum("_length").over(
        Window.partitionBy(partition_col).orderBy(cluster_col)
    )
    return (
        df.groupBy(partition_col, cluster_col)
        .agg(F.count("*").alias("_length"))
        .withColumn("_start", running_total - F.col("_length"))
    )
