"""Row-level reconciliation of the stored daily rollup against the stored facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import alias_columns, total
from loopmart.schemas import (
    DAILY_MEASURES,
    FACT_DIMENSION_KEYS,
    STATION_VERSION_KEY,
    SURROGATE_KEYS,
)
from loopmart.warehouse.facts import roll_up

ROLLUP_KEY = [*STATION_VERSION_KEY, *FACT_DIMENSION_KEYS]


def find_rollup_faults(facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each rollup key that fails reconciliation, with its ``fault`` and stored totals.

    The first matching fault applies:

    - MISSING: the key has facts but no rollup row.
    - ORPHAN: the key has rollup rows but no facts.
    - DOUBLED: the key has multiple rollup rows.
    - STALE: at least one measure differs, using null-safe comparison.
    """
    measures = F.struct(*DAILY_MEASURES)
    stored_sums = _sum_aggregates("stored")
    expected = roll_up(facts.drop(*SURROGATE_KEYS)).select(
        *ROLLUP_KEY, measures.alias("expected")
    )
    stored = daily.groupBy(*ROLLUP_KEY).agg(
        F.count("*").alias("stored_rows"),
        # Only used for single-row keys. Per-field max avoids the sort that max of a struct needs.
        F.struct(*[F.max(name).alias(name) for name in DAILY_MEASURES]).alias("found"),
        *alias_columns(stored_sums),
    )
    fault = (
        F.when(F.isnull("found"), "MISSING")
        .when(F.isnull("expected"), "ORPHAN")
        .when(F.col("stored_rows") > 1, "DOUBLED")
        .when(~F.col("found").eqNullSafe(F.col("expected")), "STALE")
    )
    return (
        expected.join(stored, ROLLUP_KEY, "full")
        .select(*ROLLUP_KEY, fault.alias("fault"), "stored_rows", *stored_sums)
        .filter("fault IS NOT NULL")
        .fillna(0, ["stored_rows"])
    )


def with_repaired_sums(faults: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the repaired rollup's totals to each fault, or nulls if the key has no rollup rows."""
    repaired_sums = daily.groupBy(*ROLLUP_KEY).agg(
        *alias_columns(_sum_aggregates("repaired"))
    )
    return faults.join(repaired_sums, ROLLUP_KEY, "left")


def _sum_aggregates(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_hours": F.sum("hours_observed"),
        f"{prefix}_flow_veh": total("total_flow_veh", "decimal(24,2)"),
        f"{prefix}_delay_veh_hours": total("total_delay_veh_hours", "decimal(24,3)"),
    }
