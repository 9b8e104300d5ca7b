"""Load and query a warehouse of freeway detector readings."""

import inspect
import logging
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from loopmart.catalog import REPORTS
from loopmart.functions.calendar import CALENDAR_END, CALENDAR_START
from loopmart.functions.measures import STANDARD_DELAY, DelayModel
from loopmart.models import congestion_risk, speed_forecast
from loopmart.plans import rebuild as rebuilding
from loopmart.plans import upkeep
from loopmart.plans.load import run_backfill, run_load
from loopmart.plans.publish import (
    control_totals,
    publish_tables,
    publish_views,
    refresh_extracts,
)
from loopmart.plans.recovery import recover_lost_readings
from loopmart.plans.rollback import withdraw_batch
from loopmart.plans.seed import read_holidays, seed_all
from loopmart.quality.load_checks import build_backfill_report
from loopmart.queries.catalog import QUERIES
from loopmart.session import build_session
from loopmart.sources.landing import (
    summarize_files,
    list_files,
    find_missing_exports,
    report_skipped_paths,
)
from loopmart.streaming.file_load import run_stream
from loopmart.warehouse.star import Scope, Star
from loopmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def seed(spark: SparkSession, args: Namespace) -> None:
    """Seed the date (2015 to 2030 by default), hour, district and holiday dimensions."""
    holidays = read_holidays(spark, args.holidays) if args.holidays else None
    seed_all(Warehouse(spark, args.warehouse), args.start, args.end, holidays)


def files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarize landing file counts and sizes by kind and year."""
    return summarize_files(list_files(spark, args.landing)).orderBy("kind", "year")


def missing(spark: SparkSession, args: Namespace) -> DataFrame:
    """List missing hourly exports by district and month."""
    return find_missing_exports(list_files(spark, args.landing)).orderBy(
        "district", "year", "month"
    )


def skipped(spark: SparkSession, args: Namespace) -> None:
    """List landing paths that loads skip because their names start with _ or a dot."""
    print(*report_skipped_paths(spark, args.landing), sep="\n")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load new and replaced files, or resume an incomplete batch."""
    warehouse = Warehouse(spark, args.warehouse)
    reload_after = (
        None if args.reload_after_days is None else timedelta(args.reload_after_days)
    )
    run_load(
        args.landing,
        warehouse,
        _resolve_batch_id(args),
        args.run_time,
        memory=reload_after,
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the given years and summarize the warehouse contents for those years."""
    warehouse = Warehouse(spark, args.warehouse)
    years = run_backfill(
        args.landing, warehouse, _resolve_batch_id(args), args.run_time, args.years
    )
    report_df = build_backfill_report(warehouse)
    return report_df.filter(report_df["year"].isin(years)).orderBy("year")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming load of the files that arrived since this command last ran."""
    warehouse = Warehouse(spark, args.warehouse)
    run_stream(
        args.landing, warehouse, f"{warehouse.root}/stream_progress", args.run_time
    )


def restage(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging from the raw readings."""
    upkeep.restage(Warehouse(spark, args.warehouse), args.start, args.end)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute dimensions, facts and rollup from the raw readings into a new warehouse."""
    raw_df = Warehouse(spark, args.warehouse).raw_readings.read()
    target = Warehouse(
        spark, args.target, DelayModel(args.free_flow_mph, args.default_length_mi)
    )
    rebuilding.rebuild(target, rebuilding.split_batches(raw_df))


def recover(spark: SparkSession, args: Namespace) -> None:
    """Restore date partitions lost in an interrupted overwrite. Also runs on every write."""
    Warehouse(spark, args.warehouse).recover()


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded dimension snapshot directories that are safe to delete."""
    print(*upkeep.superseded_snapshots(Warehouse(spark, args.warehouse)), sep="\n")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small fact files written by late-arriving batches."""
    log.info(
        "compacted the dates %s", upkeep.compact_facts(Warehouse(spark, args.warehouse))
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply corrected readings to the facts and the rollup, and drop double-counted hours."""
    warehouse = Warehouse(spark, args.warehouse)
    dates = upkeep.correct_facts(
        warehouse, _resolve_batch_id(args), args.run_time, args.start, args.end
    )
    log.info("corrected the dates %s", dates)


def recluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster facts by district within each date partition to improve data skipping."""
    upkeep.recluster_facts(Warehouse(spark, args.warehouse), args.max_dates)


def extend(spark: SparkSession, args: Namespace) -> None:
    """Extend the date dimension and reassign matching facts from the unknown date key."""
    start = args.start or CALENDAR_START
    end = args.end or CALENDAR_END
    moved_counts = upkeep.extend_calendar(Warehouse(spark, args.warehouse), start, end)
    log.info(
        "moved %d facts to %d dates", sum(moved_counts.values()), len(moved_counts)
    )


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the rollup with the facts and list the mismatches that were repaired."""
    return upkeep.repair_rollup(Warehouse(spark, args.warehouse))


def salvage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve unknown roads and districts from the inventory and load those readings as facts."""
    warehouse = Warehouse(spark, args.warehouse)
    return recover_lost_readings(warehouse, args.run_time, args.start, args.end)


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back a bad batch's readings and report the impact on each station-day."""
    return withdraw_batch(Warehouse(spark, args.warehouse), args.batch)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, audit or analysis, optionally filtered by date range and district."""
    scope = Scope(args.start, args.end, args.districts)
    return REPORTS[args.report](Star(Warehouse(spark, args.warehouse), scope))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse tables and the five published views."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_tables(warehouse)
    publish_views(Star(warehouse))
    return spark.sql(args.statement)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard extracts and report control totals for all views."""
    publish_views(Star(Warehouse(spark, args.warehouse)))
    return control_totals(spark, refresh_extracts(spark, args.extracts))


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the speed forecast and congestion risk models on readings before the run date."""
    readings = Star(Warehouse(spark, args.warehouse)).readings
    cutoff = args.run_time.date()
    speed_forecast.train(
        speed_forecast.get_mainline_speeds(readings), cutoff, f"{args.models}/speed"
    )
    congestion_risk.train(
        congestion_risk.label_congestion(readings), cutoff, f"{args.models}/risk"
    )


def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast each mainline station's speed for the hour after its latest reading."""
    # Exclude readings after the run date, which come from a faulty clock.
    scope = Scope(args.start, args.run_time.date(), args.districts)
    speeds = speed_forecast.get_mainline_speeds(
        Star(Warehouse(spark, args.warehouse), scope).readings
    )
    return speed_forecast.forecast_next_hour(speeds, f"{args.models}/speed")


def outlook(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each mainline station's hourly congestion probability for a future date."""
    return congestion_risk.forecast_day_risk(spark, f"{args.models}/risk", args.day)


def jobs(spark: SparkSession, args: Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in QUERIES.items():
        print(name, textwrap.indent(inspect.getdoc(job), "    "), sep="\n", end="\n\n")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a directory of Parquet input tables."""
    return QUERIES[args.job](spark, args.data_dir)


_ARGUMENTS = {
    "landing": {"help": "folder that holds hourly/ and meta/"},
    "warehouse": {"help": "root folder of the warehouse"},
    "target": {"help": "root folder of the new warehouse"},
    "batch": {"help": "id of a loaded batch"},
    "extracts": {"help": "folder for the extracts"},
    "models": {"help": "folder of the trained models; a new one for each training"},
    "day": {"type": date.fromisoformat, "help": "a date, as 2024-04-12"},
    "data_dir": {"help": "folder of Parquet input tables"},
    "years": {"nargs": "+", "help": "2018, 2020-2023 or all"},
    "statement": {"help": "a SELECT statement"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
    "job": {"choices": QUERIES, "metavar": "job", "help": "one of %(choices)s"},
    "--batch-id": {"help": "default: the run time as yyyyMMdd_HHmmss"},
    "--run-time": {"type": datetime.fromisoformat, "help": "default: now"},
    "--start": {"type": date.fromisoformat, "help": "first date"},
    "--end": {"type": date.fromisoformat, "help": "last date"},
    "--districts": {"type": int, "nargs": "+", "help": "district numbers"},
    "--holidays": {
        "help": "CSV file with the columns of the holiday dimension and a header"
    },
    "--reload-after-days": {
        "type": int,
        "help": "load unchanged files again; default: never",
    },
    "--max-dates": {"type": int, "help": "stop after this many dates; default: do all"},
    "--free-flow-mph": {"type": Decimal, "default": STANDARD_DELAY.free_flow_mph},
    "--default-length-mi": {
        "type": Decimal,
        "default": STANDARD_DELAY.default_length_mi,
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--show": {"type": int, "default": 40, "help": "rows to print without --output"},
}
_RUN_OPTIONS = ("--batch-id", "--run-time")
_OUTPUT_OPTIONS = ("--output", "--show")
_COMMANDS = {
    seed: ("warehouse", "--start", "--end", "--holidays"),
    files: ("landing", *_OUTPUT_OPTIONS),
    missing: ("landing", *_OUTPUT_OPTIONS),
    skipped: ("landing",),
    load: ("landing", "warehouse", *_RUN_OPTIONS, "--reload-after-days"),
    backfill: ("landing", "warehouse", "years", *_RUN_OPTIONS, *_OUTPUT_OPTIONS),
    stream: ("landing", "warehouse", "--run-time"),
    restage: ("warehouse", "--start", "--end"),
    rebuild: ("warehouse", "target", "--free-flow-mph", "--default-length-mi"),
    recover: ("warehouse",),
    superseded: ("warehouse",),
    compact: ("warehouse",),
    correct: ("warehouse", "--start", "--end", *_RUN_OPTIONS),
    recluster: ("warehouse", "--max-dates"),
    extend: ("warehouse", "--start", "--end"),
    repair: ("warehouse", *_OUTPUT_OPTIONS),
    salvage: ("warehouse", "--start", "--end", "--run-time", *_OUTPUT_OPTIONS),
    withdraw: ("warehouse", "batch", *_OUTPUT_OPTIONS),
    report: (
        "warehouse",
        "report",
        "--start",
        "--end",
        "--districts",
        *_OUTPUT_OPTIONS,
    ),
    sql: ("warehouse", "statement", *_OUTPUT_OPTIONS),
    publish: ("warehouse", "extracts", *_OUTPUT_OPTIONS),
    train: ("warehouse", "models", "--run-time"),
    forecast: (
        "warehouse",
        "models",
        "--start",
        "--districts",
        "--run-time",
        *_OUTPUT_OPTIONS,
    ),
    outlook: ("models", "day", *_OUTPUT_OPTIONS),
    jobs: (),
    query: ("data_dir", "job", *_OUTPUT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.command(build_session(args.master), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        description = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=description, description=description
        )
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(
            command=command, run_time=datetime.now().replace(microsecond=0)
        )
    return parser


def _resolve_batch_id(args: Namespace) -> str:
    return args.batch_id or f"{args.run_time:%Y%m%d_%H%M%S}"
