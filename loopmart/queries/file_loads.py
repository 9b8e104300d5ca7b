"""Jobs that ingest files from the landing zone. The files are restored from the two line archives."""

from collections.abc import Iterator
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart import schemas
from loopmart.operators.concurrency import run_concurrently
from loopmart.operators.materialize import checkpoint, new_scratch_dir
from loopmart.plans.ingest import ingest_files, quarantine_lines, record_loaded
from loopmart.plans.load import LoadStep, run_backfill, run_load
from loopmart.plans.seed import seed_dates, seed_districts, seed_hours
from loopmart.quality import integrity, load_checks
from loopmart.queries.inputs import BATCH_ID, RUN_TS, InputTables, create_warehouse
from loopmart.sources.file_names import (
    landing_file_name,
    upload_date,
    original_file_name,
)
from loopmart.sources.landing import (
    summarize_files,
    list_files,
    find_missing_exports,
    select_files_to_load,
)
from loopmart.sources.layouts import (
    HOURLY_LAYOUT,
    INVENTORY_LAYOUT,
    LAYOUTS,
    FileLayout,
)
from loopmart.sources.line_archive import restore_files, list_upload_dates
from loopmart.sources.lines import parse_lines, split_rejects
from loopmart.streaming.file_load import run_stream
from loopmart.warehouse.star import Star
from loopmart.warehouse.store import Warehouse

_ARCHIVES = {HOURLY_LAYOUT.kind: "hour_lines", INVENTORY_LAYOUT.kind: "meta_lines"}


def scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on each upload date's hourly files and return the stored rollup.

    Each day is one incremental batch, with ID yyyyMMdd, that ingests only new files.
    """
    warehouse = create_warehouse(spark)
    landing = new_scratch_dir(spark, "landing")
    archive_df = InputTables(spark, data_dir)["hour_lines"]
    for day in _land_files_by_day(archive_df, list_upload_dates(archive_df), landing):
        _run_daily_load(landing, warehouse, day)
    return warehouse.daily.read().select(*schemas.VERSIONED_DAILY_ROLLUP)


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume two daily loads, and return row counts and flow totals per table.

    The first load stops after raw staging and the last before its rollup. The totals match those
    of uninterrupted loads, showing that a restart neither drops nor duplicates rows.
    """
    warehouse = create_warehouse(spark)
    landing = new_scratch_dir(spark, "landing")
    archive_df = InputTables(spark, data_dir)["hour_lines"]
    upload_dates = list_upload_dates(archive_df)
    for day in _land_files_by_day(archive_df, upload_dates, landing):
        if day == upload_dates[0]:
            _run_daily_load(landing, warehouse, day, stop_after=LoadStep.RAW)
        if day == upload_dates[-1]:
            _run_daily_load(landing, warehouse, day, stop_after=LoadStep.FACTS)
        _run_daily_load(landing, warehouse, day)
    return load_checks.compute_warehouse_totals(warehouse)


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload date's hourly files as a stream and return the stored hourly facts.

    The stream stops after each day and resumes from its checkpoint.
    """
    warehouse = create_warehouse(spark)
    landing = new_scratch_dir(spark, "landing")
    checkpoint_dir = new_scratch_dir(spark, "progress")
    archive_df = InputTables(spark, data_dir)["hour_lines"]
    for day in _land_files_by_day(archive_df, list_upload_dates(archive_df), landing):
        run_stream(landing, warehouse, checkpoint_dir, datetime.combine(day, time.min))
    return warehouse.facts.read().select(*schemas.VERSIONED_FACTS)


def manual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly and inventory files in one run and return load totals per station.

    Each row has the station's current attributes, fact and rollup row counts, and delay, so an
    operator can check that its data loaded completely.
    """
    warehouse = create_warehouse(spark)
    run_load(_land_all_files(spark, data_dir, *LAYOUTS), warehouse, BATCH_ID, RUN_TS)
    star_schema = Star(warehouse)
    load_checks.log_row_counts(star_schema)
    return load_checks.station_totals(star_schema)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hourly files, then validate the star schema's keys and referential integrity."""
    warehouse = create_warehouse(spark)
    seed_dates(warehouse)
    seed_hours(warehouse)
    seed_districts(warehouse, InputTables(spark, data_dir)["districts"])
    run_load(
        _land_all_files(spark, data_dir, HOURLY_LAYOUT), warehouse, BATCH_ID, RUN_TS
    )
    return integrity.broken_rules(Star(warehouse))


def backfill_years(
    spark: SparkSession,
    data_dir: str,
    years: tuple[str, ...] = ("2018", "2020-2023", "2022"),
) -> DataFrame:
    """Backfill the given years and report what was found and loaded per year.

    ``years`` accepts single years, inclusive ranges or ``all``. Files for other years are not read.
    """
    warehouse = create_warehouse(spark)
    run_backfill(
        _land_all_files(spark, data_dir, *LAYOUTS), warehouse, BATCH_ID, RUN_TS, years
    )
    return load_checks.build_backfill_report(warehouse)


def hourly_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all hourly files into raw staging and return the valid lines as typed rows.

    Each row includes its source file and line number. Readings are not deduplicated.
    """
    raw_df = _with_upload_metadata(
        _ingest(spark, data_dir, HOURLY_LAYOUT).raw_readings.read()
    )
    return raw_df.select(
        "file_name", "upload_date", "file_row_number", *HOURLY_LAYOUT.columns
    )


def meta_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all inventory files into raw staging and return the valid lines as typed rows.

    The snapshot's effective date is parsed from the file name; files without one load no rows.
    """
    raw_df = _ingest(spark, data_dir, INVENTORY_LAYOUT).raw_inventory.read()
    return _with_upload_metadata(raw_df).selectExpr(
        "file_name",
        "upload_date",
        "file_row_number AS line_no",
        "meta_effective_date",
        *INVENTORY_LAYOUT.columns,
    )


def hourly_files_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid hourly lines and return them with the failing field and reject reason."""
    warehouse = create_warehouse(spark)
    archive_df = InputTables(spark, data_dir)["hour_lines"]
    _, rejected_df = split_rejects(
        parse_lines(archive_df, HOURLY_LAYOUT), HOURLY_LAYOUT
    )
    quarantine_df = rejected_df.withColumn(
        "file_name", landing_file_name(HOURLY_LAYOUT)
    )
    quarantine_lines(warehouse, quarantine_df, HOURLY_LAYOUT, BATCH_ID, RUN_TS)
    return _with_upload_metadata(warehouse.quarantine.read()).selectExpr(
        "file_name",
        "upload_date",
        "file_row_number AS line_no",
        "field_no",
        "reason",
        "line_text",
    )


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the valid line count and first rejected line for each hourly and inventory file."""
    inputs = InputTables(spark, data_dir)
    hourly_report_df, inventory_report_df = (
        load_checks.build_file_load_report(
            parse_lines(inputs[_ARCHIVES[layout.kind]], layout), layout
        )
        for layout in LAYOUTS
    )
    return hourly_report_df.unionByName(inventory_report_df)


def new_files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select files that are new, modified or expired from the load history, and record them in it.

    Load history entries expire after 64 days. A rerun against the updated history selects no files.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = create_warehouse(spark)
    history_table = warehouse.load_history
    history_table.append(
        inputs["load_history"].withColumn("ingest_batch_id", F.lit("imported"))
    )
    files_to_load_df = checkpoint(
        select_files_to_load(inputs["stage_files"], history_table.read(), RUN_TS)
    )
    record_loaded(warehouse, files_to_load_df, BATCH_ID, RUN_TS)
    return files_to_load_df


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staged file counts and sizes by file kind and year."""
    return summarize_files(InputTables(spark, data_dir)["stage_files"])


def missing_export_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district-months that lack a non-empty hourly export in the landing zone."""
    return find_missing_exports(InputTables(spark, data_dir)["stage_files"])


def _land_files_by_day(
    archive: DataFrame, days: list[date], landing: str
) -> Iterator[date]:
    """Yield each day after restoring its hourly files to the landing directory."""
    for day in days:
        restore_files(
            archive.filter(F.col("upload_date") == day), landing, HOURLY_LAYOUT
        )
        yield day


def _run_daily_load(
    landing: str, warehouse: Warehouse, day: date, stop_after: LoadStep | None = None
) -> None:
    run_ts = datetime.combine(day, time.min)
    run_load(landing, warehouse, f"{day:%Y%m%d}", run_ts, stop_after=stop_after)


def _land_all_files(spark: SparkSession, data_dir: str, *layouts: FileLayout) -> str:
    inputs = InputTables(spark, data_dir)
    landing = new_scratch_dir(spark, "landing")

    def restore_layout_files(layout: FileLayout) -> None:
        restore_files(inputs[_ARCHIVES[layout.kind]], landing, layout)

    run_concurrently(
        spark, *[partial(restore_layout_files, layout) for layout in layouts]
    )
    return landing


def _ingest(spark: SparkSession, data_dir: str, layout: FileLayout) -> Warehouse:
    warehouse = create_warehouse(spark)
    landing = _land_all_files(spark, data_dir, layout)
    ingest_files(warehouse, landing, list_files(spark, landing), BATCH_ID, RUN_TS)
    return warehouse


def _with_upload_metadata(df: DataFrame) -> DataFrame:
    return df.withColumn("upload_date", upload_date()).withColumn(
        "file_name", original_file_name()
    )
