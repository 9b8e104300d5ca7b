"""Merge operations implemented as pure DataFrame transformations."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.operators.latest import latest_per_key

SURROGATE_KEY_BUCKETS = 256


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Iterable[str],
    tiebreak_cols: Iterable[str] = (),
) -> DataFrame:
    """Overwrite matched rows with source values, including nulls, and insert unmatched rows.

    No rows are deleted. For duplicate source keys, the row with the highest ``tiebreak_cols``
    values is kept. Deduplication and the merge share a single shuffle.
    """
    combined = source.withColumn("_is_new", F.lit(True)).unionByName(
        target, allowMissingColumns=True
    )
    return latest_per_key(combined, keys, ["_is_new", *tiebreak_cols]).select(
        *target.columns
    )


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Insert source rows whose key is not in ``target``, leaving existing rows unchanged."""
    return target.unionByName(source.join(target, list(keys), "left_anti"))


def update(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, key_col: str, natural_key: Iterable[str]
) -> DataFrame:
    """Assign each new row a unique surrogate key in ``key_col``, greater than any in ``existing``.

    Rows are hashed into buckets that are numbered independently with interleaved sequences. No
    single task processes all rows, and keys are deterministic across task retries. Keys may have
    gaps.
    """
    natural_key = list(natural_key)
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(SURROGATE_KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    max_existing_key = existing.select(F.zeroifnull(F.max(key_col))).scalar()
    return new_rows.withColumn(
        key_col, (row_number - 1) * SURROGATE_KEY_BUCKETS + bucket + 1
    ).withColumn(key_col, F.col(key_col) + max_existing_key)
