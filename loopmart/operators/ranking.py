"""Exact row numbers, running totals and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.operators.materialize import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_total``: per-key sums over preceding and all rows.

    A plain window would sort all rows of a key in one task. Instead, rows are range-partitioned by
    the sort order and summed per partition, and only the partition subtotals are combined.
    Keys must not be null, and ``order`` must be unique within a key.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    key_window = Window.partitionBy(*keys)
    prior_partitions_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_rows_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(prior_partitions_window)
                for name in value_cols
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(key_window) for name in value_cols}
        )
        .drop(*value_cols)
    )
    local_sums = {
        name: F.zeroifnull(F.sum(name).over(prior_rows_window)) for name in value_cols
    }
    return partitioned_df.join(offsets_df, partition_keys).withColumns(
        {
            f"{name}_before": F.zeroifnull(f"{name}_before") + local_sums[name]
            for name in value_cols
        }
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key without shuffling all of a key's rows to one task."""
    counted_df = with_running_totals(
        df.withColumn("_rows", F.lit(1)), keys, order, ["_rows"]
    )
    return counted_df.withColumn(output_col, F.expr("_rows_before + 1")).drop(
        "_slice", "_rows", "_rows_before", "_rows_total"
    )


def with_next(
    df: DataFrame, keys: Sequence[str], position_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the row at the next position; null for a key's last row."""
    lead_df = df.select(
        *keys,
        (F.col(position_col) - 1).alias(position_col),
        *[F.col(name).alias(f"next_{name}") for name in columns],
    )
    return df.join(lead_df, [*keys, position_col], "left")


def with_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Add each group's nearest-rank quantile: the value at ascending rank ceil(percent * n / 100).

    Each group is sorted in one task, so pass groups whose size is bounded by the calendar, or a
    histogram with its counts in ``weight_col``. Values must not be null.
    """
    group_window = Window.partitionBy(*keys)
    count = F.sum(weight_col) if weight_col else F.count("*")
    meets_threshold = (
        count.over(group_window.orderBy(value_col)) * 100
        >= count.over(group_window) * percent
    )
    candidates_df = df.withColumn(output_col, F.when(meets_threshold, F.col(value_col)))
    return candidates_df.withColumn(output_col, F.min(output_col).over(group_window))
