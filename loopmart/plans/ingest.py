"""Ingest landing files into raw staging and quarantine invalid lines."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date, timestamp_ntz_literal
from loopmart.operators.concurrency import run_concurrently
from loopmart.operators.materialize import checkpoint
from loopmart.schemas import FILE_LISTING
from loopmart.sources.layouts import HOURLY_LAYOUT, LAYOUTS, FileLayout
from loopmart.sources.lines import split_rejects
from loopmart.sources.text_files import parse_files, scan_files
from loopmart.warehouse.facts import add_audit_columns
from loopmart.warehouse.store import Warehouse

# A single task can parse a gzip file up to this size in a few seconds.
SMALL_GZIP_BYTES = 8 * 1024 * 1024


def ingest_files(
    warehouse: Warehouse,
    landing: str,
    files_df: DataFrame,
    batch_id: str,
    run_ts: datetime,
) -> None:
    """Ingest the listed files under a batch id, then record them in the load history.

    Until the files are recorded, a retry overwrites whatever the batch wrote previously.
    """
    spark = warehouse.spark
    files_df = checkpoint(files_df.select(*FILE_LISTING, "paths"))
    # Spark needs the paths on the driver to plan a scan; its own file listing collects them too.
    selected_files = files_df.select("file_name", "size_bytes", "paths").collect()

    def ingest_layout(layout: FileLayout) -> None:
        layout_files = [
            file
            for file in selected_files
            if file.file_name.startswith(f"{layout.kind}/")
        ]
        if layout_files:
            scanned = scan_files(
                spark, [path for file in layout_files for path in file.paths]
            )
            parsed_df = parse_files(
                scanned, landing, layout, spread=_has_straggler(spark, layout_files)
            )
            write_parsed_lines(warehouse, parsed_df, layout, batch_id, run_ts)

    run_concurrently(spark, *[partial(ingest_layout, layout) for layout in LAYOUTS])
    if selected_files:
        record_loaded(warehouse, files_df, batch_id, run_ts)


def write_parsed_lines(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    layout: FileLayout,
    batch_id: str,
    run_ts: datetime,
) -> None:
    """Write valid lines to the layout's raw table and rejected lines to the quarantine table."""
    valid_df, rejected_df = split_rejects(parsed_df, layout)
    raw_df = with_lineage(valid_df, batch_id, run_ts)
    if layout is HOURLY_LAYOUT:
        table, raw_df = warehouse.raw_readings, raw_df.withColumn(
            "sample_date", sample_date()
        )
    else:
        table = warehouse.raw_inventory
    run_concurrently(
        warehouse.spark,
        lambda: table.replace_partitions(raw_df, arranged=layout is not HOURLY_LAYOUT),
        lambda: quarantine_lines(warehouse, rejected_df, layout, batch_id, run_ts),
    )


def quarantine_lines(
    warehouse: Warehouse,
    rejected_df: DataFrame,
    layout: FileLayout,
    batch_id: str,
    run_ts: datetime,
) -> None:
    """Quarantine rejected lines verbatim, with the failing field and the rejection reason."""
    quarantine_df = with_lineage(rejected_df, batch_id, run_ts).withColumn(
        "kind", F.lit(layout.kind)
    )
    warehouse.quarantine.replace_partitions(quarantine_df, arranged=True)


def record_loaded(
    warehouse: Warehouse, files_df: DataFrame, batch_id: str, run_ts: datetime
) -> None:
    """Add files to the load history so that later runs skip them."""
    warehouse.load_history.replace_partitions(
        add_audit_columns(files_df, batch_id, run_ts), arranged=True
    )


def with_lineage(lines_df: DataFrame, batch_id: str, run_ts: datetime) -> DataFrame:
    """Add lineage columns: file row number, batch id and ingestion timestamp."""
    return lines_df.withColumnRenamed("line_no", "file_row_number").withColumns(
        {"ingest_batch_id": F.lit(batch_id), "ingest_ts": timestamp_ntz_literal(run_ts)}
    )


def _has_straggler(spark: SparkSession, files: Sequence[Row]) -> bool:
    """Return whether any gzip file is large enough to cause a straggler task."""
    gzip_files = [file for file in files if file.file_name.endswith(".gz")]
    max_gzip_bytes = max(
        (file.size_bytes / len(file.paths) for file in gzip_files), default=0
    )
    bytes_per_core = (
        sum(file.size_bytes for file in files) / spark.sparkContext.defaultParallelism
    )
    return max_gzip_bytes > max(SMALL_GZIP_BYTES, 2 * bytes_per_core)
