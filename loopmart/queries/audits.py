"""Data quality checks and audits computed from raw staging and the station records."""

from pyspark.sql import DataFrame, SparkSession

from loopmart.operators.materialize import new_scratch_dir
from loopmart.plans.batch import batch_from_raw
from loopmart.plans.rebuild import rebuild, split_batches
from loopmart.plans.restate import CHANGES_SCHEMA, RestatementFeed
from loopmart.quality import (
    batches,
    detectors,
    fact_audits,
    load_checks,
    station_records,
)
from loopmart.queries.inputs import BATCH_ID, RUN_TS, InputTables, create_warehouse
from loopmart.reports import views
from loopmart.warehouse.staging import deduplicate_inventory_snapshots
from loopmart.warehouse.star import Star
from loopmart.warehouse.stations import station_profiles


def load_check_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw, deduplicated, fact and rollup rows of a full load, per year.

    An unexpectedly large drop between consecutive stages shows where a year's rows were lost.
    """
    return load_checks.count_expected_rows_by_year(
        InputTables(spark, data_dir).one_load
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings and return the row count and total flow of the stored facts and rollup.

    The two flow totals must match.
    """
    warehouse = create_warehouse(spark)
    rebuild(
        warehouse,
        [
            batch_from_raw(
                InputTables(spark, data_dir)["raw_readings"], BATCH_ID, RUN_TS
            )
        ],
    )
    return load_checks.fact_and_rollup_totals(Star(warehouse))


def district_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest rows of the district scorecard."""
    inputs = InputTables(spark, data_dir)
    return load_checks.preview_district_summary(
        views.district_summary(inputs.one_load.daily, inputs["districts"])
    )


def dropped_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each batch's raw readings reach the reports and where the rest are dropped."""
    inputs = InputTables(spark, data_dir)
    return batches.count_reading_outcomes(inputs.one_load, inputs["districts"])


def batch_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's new hours, late-arriving hours, corrections and duplicates."""
    return batches.count_batch_changes(InputTables(spark, data_dir)["raw_readings"])


def daily_restatement_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store station-day totals, restate them as corrections arrive, and return each batch's changes.

    Each change record has the old and new values so that consumers can keep their copies in sync.
    """
    feed = RestatementFeed(spark, new_scratch_dir(spark, "restatements"))
    for batch in split_batches(
        InputTables(spark, data_dir)["raw_readings"], condense=False
    ):
        feed.apply(batch)
    return feed.changes.read().select(*CHANGES_SCHEMA)


def unapplied_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours that were corrected in staging but not in the append-only fact table."""
    return fact_audits.unapplied_corrections(
        *InputTables(spark, data_dir).history.redelivered()
    )


def double_counted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the excess flow and delay from hours reloaded under a new station version."""
    return fact_audits.find_double_counted_hours(
        InputTables(spark, data_dir).history.facts
    )


def closed_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of station versioning on the scorecard and the bottleneck list."""
    inputs = InputTables(spark, data_dir)
    history = inputs.history
    return fact_audits.compute_closed_version_impact(
        history.daily, history.stations, inputs["districts"]
    )


def imputed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district's yearly delay that comes from imputed readings.

    The reports give every reading full weight regardless of ``pct_observed``, so a year-over-year
    change in delay may only reflect a change in detector health.
    """
    return fact_audits.compute_imputed_delay(
        InputTables(spark, data_dir).one_load.facts
    )


def station_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each station in the dimension has one current row and contiguous versions."""
    return station_records.audit_station_versions(
        InputTables(spark, data_dir)["station_dim"]
    )


def station_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each station changed road, district or type, by sample time, not load time."""
    return station_records.derive_reported_periods(
        InputTables(spark, data_dir).one_load.staging
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build effective-dated station versions from the inventory, also tracking lanes and location."""
    snapshots = deduplicate_inventory_snapshots(
        InputTables(spark, data_dir)["raw_station_meta"]
    )
    return station_records.build_inventory_history(snapshots)


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reporting stations with the station inventory and flag mismatches."""
    inputs = InputTables(spark, data_dir)
    profiles = station_profiles(inputs["raw_readings"])
    return station_records.check_inventory_conflicts(profiles, inputs.inventory)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each station's reading history.

    A gap shared by all stations indicates a missing export; any other is a detector outage.
    """
    return detectors.find_reading_gaps(InputTables(spark, data_dir)["raw_readings"])


def detector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a health status to each station-day.

    The status is the first match among DEAD, IMPLAUSIBLE, STUCK, LOW_OBSERVED, INCOMPLETE and GOOD.
    """
    return detectors.diagnose_detector_health(
        InputTables(spark, data_dir).one_load.staging
    )


def speed_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate speeds for gaps of up to five hours."""
    return detectors.fill_speed_gaps(InputTables(spark, data_dir).one_load.staging)
