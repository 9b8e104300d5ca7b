"""Deduplicate raw readings by station and timestamp, and raw inventory rows by station."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date
from loopmart.operators.latest import latest_per_key
from loopmart.operators.packing import DateSize, reduce_by_date
from loopmart.schemas import INVENTORY_KEY, INVENTORY_VALUES, LINEAGE, READING_KEY

# Breaks ties between inventory rows of the same station and snapshot when line numbers are unknown.
INVENTORY_TIE_BREAK_COLUMNS = ("ingest_ts", *INVENTORY_VALUES)


def latest_readings(raw: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each station and timestamp."""
    return latest_per_key(raw, READING_KEY, LINEAGE).drop(*LINEAGE)


def latest_readings_by_date(
    raw: DataFrame,
    date_sizes: Sequence[DateSize] | None = None,
    order: Iterable[str] = LINEAGE,
) -> DataFrame:
    """Return ``latest_readings`` with ``sample_date``, clustered for a date-partitioned write."""
    dated_readings = raw.withColumn("sample_date", sample_date())
    deduplicate = partial(latest_per_key, order=order)
    return reduce_by_date(
        dated_readings, list(READING_KEY), "sample_date", deduplicate, date_sizes
    ).drop(*LINEAGE)


def latest_readings_per_batch(raw: DataFrame) -> DataFrame:
    """Return the rows each batch stages: its latest record for each station and timestamp."""
    return latest_per_key(raw, [*READING_KEY, "ingest_batch_id"], LINEAGE).drop(
        *LINEAGE
    )


def deduplicate_inventory_snapshots(
    raw_inventory: DataFrame, tie_break: Iterable[str] = INVENTORY_TIE_BREAK_COLUMNS
) -> DataFrame:
    """Return one row per station and snapshot date."""
    snapshots = latest_per_key(raw_inventory, INVENTORY_KEY, tie_break)
    return snapshots.select(*INVENTORY_KEY, *INVENTORY_VALUES)


def latest_inventory(
    raw_inventory: DataFrame, tie_break: Iterable[str] = INVENTORY_TIE_BREAK_COLUMNS
) -> DataFrame:
    """Return each station's latest snapshot row. Nulls are not filled from older snapshots."""
    latest = latest_per_key(
        raw_inventory, ["station_id"], ["meta_effective_date", *tie_break]
    )
    return latest.select(*INVENTORY_KEY, *INVENTORY_VALUES)


def count_inventory_snapshots(raw_inventory: DataFrame) -> DataFrame:
    """Count the inventory snapshots in which each station appears."""
    return raw_inventory.groupBy("station_id").agg(
        F.count_distinct("meta_effective_date").alias("editions")
    )
