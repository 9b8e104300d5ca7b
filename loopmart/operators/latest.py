"""Top-N selection and deduplication by key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame,
    keys: Iterable[str],
    order: Iterable[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000). Each task therefore shuffles at most
    ``n`` rows per key, regardless of skew. Unlike ``max_by`` over a struct, this form also lets
    Spark prune columns that the caller does not use.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Iterable[str], order: Iterable[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Iterable[str], order: Iterable[str]
) -> DataFrame:
    """Return the latest row per key, sorting by the ``order`` columns descending, nulls last."""
    return first_per_key(rows, keys, [F.desc(name) for name in order])
