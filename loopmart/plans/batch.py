"""Pipeline steps that process one batch from raw staging to the daily rollup.

Each step reads only the partitions for the batch's dates, so its cost scales with batch size rather
than table history. Every step is idempotent when retried immediately.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.calendar import UNKNOWN_DATE_KEY
from loopmart.functions.clock import is_sampled_on, sample_date
from loopmart.operators.hour_sets import (
    build_hour_sets,
    filter_hour_sets_by_date,
    count_hour_sets_by_date,
    exclude_hour_sets,
)
from loopmart.operators.latest import latest_per_key
from loopmart.operators.materialize import BROADCAST_LIMIT_BYTES, checkpoint
from loopmart.operators.packing import (
    DateSize,
    group_dates_by_size,
    compute_date_sizes,
    merge_by_date,
)
from loopmart.schemas import LINEAGE, READING_KEY
from loopmart.sources.tables import PartitionedTable
from loopmart.warehouse import facts
from loopmart.warehouse.digest import compute_readings_digest
from loopmart.warehouse.freeways import merge_freeways
from loopmart.warehouse.staging import (
    latest_inventory,
    latest_readings,
    latest_readings_by_date,
)
from loopmart.warehouse.stations import (
    has_profile_changes,
    enrich_stations,
    merge_profiles,
    merge_stations,
)
from loopmart.warehouse.store import Warehouse

_BYTES_PER_BROADCAST_KEY = 64


@dataclass(frozen=True)
class Batch:
    """The raw readings of one run, with their digest and row counts per sample date."""

    batch_id: str
    run_ts: datetime
    raw: DataFrame
    digest: DataFrame
    sizes: Sequence[DateSize]

    @property
    def sample_dates(self) -> list[date]:
        """The dates on which the readings were sampled."""
        return [size.day for size in self.sizes]

    @property
    def busiest_date_rows(self) -> int:
        """The maximum number of readings on any single date."""
        return max((size.length for size in self.sizes), default=0)

    def on_dates(self, dates: Collection[date]) -> Self:
        """Return a copy of the batch filtered to the given sample dates."""
        date_filter = is_sampled_on(dates)
        sizes = [size for size in self.sizes if size.day in dates]
        raw_df = self.raw.filter(date_filter)
        digest_df = self.digest.filter(date_filter)
        return replace(self, raw=raw_df, digest=digest_df, sizes=sizes)


def batch_from_raw(raw_df: DataFrame, batch_id: str, run_ts: datetime) -> Batch:
    """Build a single batch from all rows of a raw table. Eagerly scans the rows once."""
    raw_df = raw_df.withColumn("ingest_batch_id", F.lit(batch_id))
    digest_df = compute_readings_digest(raw_df)
    sizes = [DateSize(*row) for row in date_sizes_from_digest(digest_df).collect()]
    return Batch(batch_id, run_ts, raw_df, digest_df, sizes)


def read_batch(warehouse: Warehouse, batch_id: str, run_ts: datetime) -> Batch:
    """Read a batch from the warehouse's raw staging."""
    return batch_from_raw(
        warehouse.raw_readings.read_partitions([batch_id]), batch_id, run_ts
    )


def date_sizes_from_digest(digest_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``DateSize`` fields for each date in a digest."""
    return compute_date_sizes(
        digest_df, ["station_id"], "sample_date", F.col("readings"), *group_cols
    )


def stage_readings(warehouse: Warehouse, batch: Batch) -> None:
    """Deduplicate the batch and upsert it into staging."""
    upsert_readings(warehouse.staging, batch)


def upsert_readings(table: PartitionedTable, batch: Batch) -> None:
    """Upsert the batch by rewriting its date partitions, with one reading per station and time."""
    for merged_df in _merge_in_chunks(table, batch):
        table.replace_partitions(merged_df, arranged=True)


def merge_readings(
    table: PartitionedTable, batch: Batch, hour_sets_df: DataFrame | None = None
) -> DataFrame:
    """Merge the deduplicated batch with the existing readings for its dates, clustered by date.

    ``hour_sets_df`` holds the batch's hour sets for dates already in the table. It is broadcast, so
    it must be small. This lets the existing rows be rewritten without a shuffle.
    """
    existing_dates = [size.day for size in _existing_date_sizes(table, batch)]
    if hour_sets_df is None:
        hour_sets_df = build_hour_sets(batch.raw.filter(is_sampled_on(existing_dates)))
    retained_df = exclude_hour_sets(
        table.read_partitions(existing_dates), F.broadcast(hour_sets_df)
    )
    return (
        latest_readings_by_date(batch.raw, batch.sizes)
        .select(*table.schema)
        .unionByName(retained_df)
    )


def _merge_in_chunks(table: PartitionedTable, batch: Batch) -> Iterator[DataFrame]:
    """Yield merged readings in chunks of dates whose hour sets fit within the broadcast limit.

    Existing rows are shuffled with the batch only for dates that exceed the limit on their own.
    """
    existing_date_sizes = _existing_date_sizes(table, batch)
    max_broadcast_keys = BROADCAST_LIMIT_BYTES // _BYTES_PER_BROADCAST_KEY
    if sum(size.length for size in existing_date_sizes) <= max_broadcast_keys:
        yield merge_readings(table, batch)
        return
    hour_sets_df = checkpoint(
        build_hour_sets(
            batch.raw.filter(is_sampled_on(size.day for size in existing_date_sizes))
        )
    )
    counts = count_hour_sets_by_date(hour_sets_df)
    oversized_dates = {
        day for day, count in counts.items() if count > max_broadcast_keys
    }
    broadcast_counts = {
        day: counts.get(day, 0)
        for day in batch.sample_dates
        if day not in oversized_dates
    }
    for dates in group_dates_by_size(table.spark, broadcast_counts, max_broadcast_keys):
        yield merge_readings(
            table, batch.on_dates(dates), filter_hour_sets_by_date(hour_sets_df, dates)
        )
    if oversized_dates:
        sub_batch = batch.on_dates(oversized_dates)
        new_df = sub_batch.raw.withColumns(
            {"sample_date": sample_date(), "_is_new": F.lit(True)}
        )
        deduplicate = partial(latest_per_key, order=["_is_new", *LINEAGE])
        yield merge_by_date(
            table, new_df, list(READING_KEY), deduplicate, sub_batch.sizes
        ).select(*table.schema)


def _existing_date_sizes(table: PartitionedTable, batch: Batch) -> list[DateSize]:
    new_dates = table.missing_partitions(batch.sample_dates)
    return [size for size in batch.sizes if size.day not in new_dates]


def recover_staging(warehouse: Warehouse, batch: Batch) -> None:
    """Restore missing staging partitions from earlier batches in raw staging.

    Spark replaces a partition by deleting it and moving the new one into place. A crash between the
    two steps loses that partition, so only this batch's dates can be affected.
    """
    missing_dates = warehouse.staging.missing_partitions(batch.sample_dates)
    raw_df = warehouse.raw_readings.read_partitions(missing_dates, level=1)
    prior_batches_df = raw_df.filter(F.col("ingest_batch_id") != batch.batch_id)
    if not prior_batches_df.isEmpty():
        warehouse.staging.replace_partitions(latest_readings(prior_batches_df))


def merge_dimensions(
    warehouse: Warehouse, batch: Batch, always: bool = True
) -> facts.KeyLookup:
    """Update the station and freeway dimensions and return a lookup of their stored keys.

    If ``always`` is false, the merge is skipped when there are no new or changed stations.
    """
    profiles_df = merge_profiles(warehouse.profiles.read(), batch.digest)
    profiles_df = warehouse.profiles.write(profiles_df, arranged=True)
    stations_df = warehouse.stations.read_if_written()
    freeways_df = warehouse.freeways.read()
    if always or stations_df is None or has_profile_changes(stations_df, profiles_df):
        merged_df = merge_stations(warehouse.stations.read(), profiles_df, batch.run_ts)
        if warehouse.raw_inventory.exists():
            inventory_df = latest_inventory(
                warehouse.raw_inventory.read(), tie_break=LINEAGE
            )
            merged_df = enrich_stations(merged_df, inventory_df)
        # On the initial load, all rows already come from the shuffle that assigns surrogate keys.
        is_initial_load = stations_df is None
        stations_df = warehouse.stations.write(merged_df, arranged=is_initial_load)
        freeways_df = merge_freeways(freeways_df, stations_df, batch.run_ts)
        freeways_df = warehouse.freeways.write(freeways_df, arranged=is_initial_load)
    return facts.KeyLookup(stations_df, freeways_df)


def append_facts(
    warehouse: Warehouse, batch: Batch, key_lookup: facts.KeyLookup
) -> None:
    """Append facts for the batch's staged readings that have not been loaded yet.

    Staging has the same layout as the fact table. Dates with no existing facts need no duplicate
    check, so their readings are written without a shuffle, one group of dates at a time.
    """

    def read_staged(dates: Iterable[date]) -> DataFrame:
        staged_df = warehouse.staging.read_partitions(dates)
        return key_lookup.resolve(
            staged_df.filter(F.col("ingest_batch_id") == batch.batch_id)
        )

    dates_to_check = (
        get_dates_with_facts(warehouse, batch)
        if key_lookup.is_small
        else set(batch.sample_dates)
    )
    unloaded_df = filter_unloaded_readings(
        warehouse, dates_to_check, read_staged(dates_to_check)
    )
    new_date_counts = {
        size.day: size.length for size in batch.sizes if size.day not in dates_to_check
    }
    first_group, *remaining_groups = group_dates_by_size(
        warehouse.spark, new_date_counts
    ) or [[]]
    write_facts(warehouse, batch, read_staged(first_group).unionByName(unloaded_df))
    for dates in remaining_groups:
        write_facts(warehouse, batch, read_staged(dates))


def get_dates_with_facts(warehouse: Warehouse, batch: Batch) -> set[date]:
    """Return the batch's dates that may already have stored facts."""
    calendar = warehouse.calendar
    date_keys = calendar.keys_of(batch.sample_dates)
    missing_keys = warehouse.facts.missing_partitions(set(date_keys.values()))
    dates = {day for day, key in date_keys.items() if key not in missing_keys}
    if calendar.dates is not None:
        # Facts loaded before their date was added to the calendar have the unknown date key.
        unknown_dates_df = warehouse.facts.read_partitions([UNKNOWN_DATE_KEY]).select(
            sample_date()
        )
        dates.update(
            day for (day,) in unknown_dates_df.distinct().collect() if day in date_keys
        )
    return dates


def filter_unloaded_readings(
    warehouse: Warehouse, dates: Collection[date], keyed_df: DataFrame
) -> DataFrame:
    """Return the keyed readings with no existing fact on the given dates, clustered by date."""
    date_keys = (
        {*warehouse.calendar.keys_of(dates).values(), UNKNOWN_DATE_KEY} if dates else ()
    )
    existing_df = warehouse.facts.read_partitions(date_keys).filter(
        (F.col("posted_date_sk") != UNKNOWN_DATE_KEY) | is_sampled_on(dates)
    )
    return facts.unloaded_readings(keyed_df, existing_df).hint(
        "rebalance", "sample_date"
    )


def write_facts(warehouse: Warehouse, batch: Batch, keyed_df: DataFrame) -> None:
    """Derive and append facts from keyed readings that are already clustered by date.

    Measures are derived last to keep them out of any shuffle.
    """
    warehouse.record_delay_model()
    facts_df = facts.with_fact_key(
        facts.derive_facts(keyed_df, warehouse.delay_model, warehouse.calendar)
    )
    output_df = facts.add_audit_columns(facts_df, batch.batch_id, batch.run_ts)
    warehouse.facts.append(
        output_df, arranged=True, partition_rows=batch.busiest_date_rows
    )


def refresh_rollup(warehouse: Warehouse, batch: Batch) -> None:
    """Recompute the daily rollup only for dates on which the batch wrote facts."""
    date_keys = set(warehouse.calendar.keys_of(batch.sample_dates).values())
    facts_df = warehouse.facts.read_partitions(date_keys)
    # If none of the dates has a rollup yet, they all need one, so skip the filter.
    if warehouse.daily.missing_partitions(date_keys) != date_keys:
        facts_df = facts.get_facts_on_affected_dates(facts_df, batch.batch_id)
    daily_df = facts.add_audit_columns(
        facts.roll_up(facts_df), batch.batch_id, batch.run_ts
    )
    warehouse.daily.replace_partitions(daily_df)
