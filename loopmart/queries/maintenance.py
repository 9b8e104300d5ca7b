"""Jobs that maintain the staging, dimension, fact and rollup tables from raw staging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart import schemas
from loopmart.functions.calendar import date_key
from loopmart.functions.clock import sample_date
from loopmart.operators.clustering import repartition_unless_skewed, measure_skew
from loopmart.operators.concurrency import run_concurrently
from loopmart.operators.materialize import checkpoint
from loopmart.plans import batch as steps
from loopmart.plans import publish, seed, upkeep
from loopmart.plans.rebuild import rebuild, split_batches
from loopmart.quality.load_checks import with_reading_counts
from loopmart.queries.inputs import (
    BATCH_ID,
    RUN_TS,
    InputTables,
    create_warehouse,
    materialize_table,
)
from loopmart.reports.dashboard import district_hours
from loopmart.warehouse import facts, seeds, stations
from loopmart.warehouse.freeways import merge_freeways
from loopmart.warehouse.staging import count_inventory_snapshots, latest_readings
from loopmart.warehouse.star import Scope, Star
from loopmart.warehouse.store import Warehouse


def staging_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batches sequentially and return the stored staging table.

    The table has one row per station and timestamp, with values from that key's latest batch.
    """
    warehouse = create_warehouse(spark)
    for batch in split_batches(
        InputTables(spark, data_dir)["raw_readings"], condense=False
    ):
        steps.stage_readings(warehouse, batch)
    return warehouse.staging.read().select(*schemas.STAGED_READINGS)


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's road, district and type from its latest reading."""
    return stations.station_profiles(InputTables(spark, data_dir)["raw_readings"])


def station_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stations from the readings into an existing SCD Type 2 dimension and write it.

    A current version that differs from the station's latest reading is expired, and a new version
    is inserted for any station without a current one. Existing surrogate keys never change.
    """
    warehouse = create_warehouse(spark)
    profiles_df = warehouse.profiles.write(station_profiles(spark, data_dir))
    existing_df = checkpoint(
        stations.add_version_numbers(InputTables(spark, data_dir)["station_dim"])
    )
    return warehouse.stations.write(
        stations.merge_stations(existing_df, profiles_df, RUN_TS)
    )


def station_metadata_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest inventory record and the number of snapshots it appears in."""
    inputs = InputTables(spark, data_dir)
    return inputs.inventory.join(
        count_inventory_snapshots(inputs["raw_station_meta"]), "station_id"
    )


def station_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the location, lane count and name of current station versions from the inventory.

    This is an SCD Type 1 update: no versions are inserted, and expired versions are unchanged.
    """
    inputs = InputTables(spark, data_dir)
    return materialize_table(
        stations.enrich_stations(inputs["station_dim"], inputs.inventory), "stations"
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 station history that merging the batches sequentially would produce.

    Each version is valid from the ingest time of its batch until that of the next version.
    """
    return materialize_table(
        InputTables(spark, data_dir).history.versions, "station_versions"
    )


def freeway_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing roads from current stations into an existing freeway dimension and write it.

    Existing rows keep their keys and manually edited labels. ``is_new`` flags the inserted rows.
    """
    existing_df = InputTables(spark, data_dir)["freeway_dim"]
    merged_df = create_warehouse(spark).freeways.write(
        merge_freeways(existing_df, station_version_merge(spark, data_dir), RUN_TS)
    )
    existing_keys_df = existing_df.selectExpr("freeway_sk", "false AS is_new")
    return merged_df.join(existing_keys_df, "freeway_sk", "left").fillna(
        True, ["is_new"]
    )


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings as one batch and return the stored hourly facts.

    The latest record for each reading on a known road produces one fact row with delay,
    vehicle-miles and vehicle-hours.
    """
    warehouse, _ = _write_facts(spark, data_dir)
    return warehouse.facts.read().select(*schemas.READING_KEY, *schemas.FACT_VALUES)


def hourly_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts batch by batch and return the stored fact table.

    Each hour is loaded once per station version, so later corrections are ignored.
    """
    warehouse = create_warehouse(spark)
    rebuild(
        warehouse,
        split_batches(InputTables(spark, data_dir)["raw_readings"]),
        with_rollup=False,
    )
    return warehouse.facts.read().select(*schemas.VERSIONED_FACTS)


def corrected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches sequentially, reconcile the fact table with staging, and return it.

    Loads are append-only. After reconciliation, each station-hour has one row with its latest
    reported measures.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        lambda: rebuild(warehouse, split_batches(inputs["raw_readings"])),
        lambda: warehouse.staging.append(inputs.history.staging_by_date, arranged=True),
    )
    upkeep.correct_facts(warehouse, BATCH_ID, RUN_TS)
    return warehouse.facts.read().select(*schemas.VERSIONED_FACTS)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all readings as one batch and return the stored station-day rollup."""
    warehouse = create_warehouse(spark)
    batch = steps.batch_from_raw(
        InputTables(spark, data_dir)["raw_readings"], BATCH_ID, RUN_TS
    )
    dimension_keys, skew_stats = run_concurrently(
        spark,
        lambda: steps.merge_dimensions(warehouse, batch),
        lambda: measure_skew(batch.digest, "station_id", F.col("readings")),
    )
    readings_df = latest_readings(
        repartition_unless_skewed(batch.raw, "station_id", skew_stats)
    )
    daily_df = facts.roll_up(facts.derive_facts(dimension_keys.resolve(readings_df)))
    warehouse.daily.replace_partitions(
        facts.add_audit_columns(daily_df, BATCH_ID, RUN_TS)
    )
    return warehouse.daily.read().select(
        "station_id", *schemas.FACT_DIMENSION_KEYS, *schemas.DAILY_MEASURES
    )


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rollup after each batch for the dates with new facts, and return it.

    Each row has the ID of the last batch that added any fact for its date.
    """
    warehouse = create_warehouse(spark)
    rebuild(warehouse, split_batches(InputTables(spark, data_dir)["raw_readings"]))
    return warehouse.daily.read().select(*schemas.VERSIONED_DAILY_ROLLUP)


def scoped_fact_report(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 12, 1),
    end: date = date(2022, 12, 31),
    districts: tuple[int, ...] = (7, 11),
) -> DataFrame:
    """Write all facts, then aggregate by hour, scanning only the given dates and districts."""
    warehouse, _ = _write_facts(spark, data_dir)
    return district_hours(Star(warehouse, Scope(start, end, districts)).facts)


def publish_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, publish its five views, write the extracts, and return control totals.

    Delay and flow totals must match across all views except the bottleneck view.
    """
    inputs = InputTables(spark, data_dir)
    warehouse, batch = _write_facts(spark, data_dir)
    enriched_stations_df = stations.enrich_stations(
        warehouse.stations.read(), inputs.inventory
    )
    run_concurrently(
        spark,
        lambda: steps.refresh_rollup(warehouse, batch),
        lambda: warehouse.stations.write(enriched_stations_df),
        lambda: seed.seed_districts(warehouse, inputs["districts"]),
        lambda: seed.seed_holidays(warehouse, inputs["holidays"]),
    )
    publish.publish_views(Star(warehouse))
    extracts = publish.refresh_extracts(spark, f"{warehouse.root}/extracts")
    return publish.control_totals(spark, extracts)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the date dimension and count raw readings per date.

    Out-of-range readings map to the unknown date member, so the counts sum to the input row count.
    """
    raw_df = InputTables(spark, data_dir)["raw_readings"]
    dates_df = seed.seed_dates(create_warehouse(spark))
    return with_reading_counts(dates_df, "date_sk", raw_df, date_key("sample_datetime"))


def time_of_day_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the time-of-day dimension and count raw readings per hour."""
    raw_df = InputTables(spark, data_dir)["raw_readings"]
    hours_df = seed.seed_hours(create_warehouse(spark))
    return with_reading_counts(hours_df, "hour_sk", raw_df, F.hour("sample_datetime"))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the holiday dimension from the holiday rules and count raw readings per holiday."""
    raw_df = InputTables(spark, data_dir)["raw_readings"]
    holidays_df = seed.seed_holidays(
        create_warehouse(spark), seeds.build_holiday_dimension(spark)
    )
    return with_reading_counts(holidays_df, "holiday_date", raw_df, sample_date())


def _write_facts(spark: SparkSession, data_dir: str) -> tuple[Warehouse, steps.Batch]:
    warehouse = create_warehouse(spark)
    batch = steps.batch_from_raw(
        InputTables(spark, data_dir)["raw_readings"], BATCH_ID, RUN_TS
    )
    rebuild(warehouse, [batch], with_rollup=False)
    return warehouse, batch
