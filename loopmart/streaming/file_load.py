"""Run the end-to-end warehouse load as a stream over the landing files."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loopmart.plans.ingest import write_parsed_lines
from loopmart.plans.load import run_batch
from loopmart.sources import folders
from loopmart.sources.file_names import upload_date
from loopmart.sources.landing import report_skipped_paths
from loopmart.sources.layouts import HOURLY_LAYOUT, INVENTORY_LAYOUT, FileLayout
from loopmart.sources.text_files import parse_files, scan_file_stream
from loopmart.streaming.drain import drain
from loopmart.warehouse.store import Warehouse

_BATCH_PREFIXES = {HOURLY_LAYOUT: "", INVENTORY_LAYOUT: "inventory_"}


def run_stream(
    landing_dir: str, warehouse: Warehouse, checkpoint_dir: str, run_ts: datetime
) -> list[str]:
    """Load the files that arrived since the last call, one batch per file kind and upload date.

    Spark's file source tracks files by path. Put each day's files in an upload directory, such as
    ``hourly/2024-04-02/``, so that a reused file name is treated as a new file. Returns the paths
    that were skipped because they have hidden names.
    """
    # A batch left unfinished by a crash must be resumed before any other batch runs.
    unfinished_ids = warehouse.batches.unfinished()
    resumes_inventory = any(
        batch_id.startswith(_BATCH_PREFIXES[INVENTORY_LAYOUT])
        for batch_id in unfinished_ids
    )
    for layout in (
        (INVENTORY_LAYOUT, HOURLY_LAYOUT)
        if resumes_inventory
        else (HOURLY_LAYOUT, INVENTORY_LAYOUT)
    ):
        if folders.exists(warehouse.spark, f"{landing_dir}/{layout.kind}"):
            _drain_files(
                landing_dir,
                layout,
                warehouse,
                f"{checkpoint_dir}/{layout.kind}",
                run_ts,
            )
    return report_skipped_paths(warehouse.spark, landing_dir)


def _drain_files(
    landing_dir: str,
    layout: FileLayout,
    warehouse: Warehouse,
    checkpoint_dir: str,
    run_ts: datetime,
) -> None:
    def load_micro_batch(scanned_df: DataFrame, micro_batch_id: int) -> None:
        lines_df = parse_files(scanned_df, landing_dir, layout, spread=True)
        upload_dates = [
            day for (day,) in lines_df.select(upload_date()).distinct().collect()
        ]
        for day in sorted(upload_dates, key=lambda day: day or date.min):
            base_id = _resolve_batch_id(
                warehouse.spark, checkpoint_dir, day, micro_batch_id
            )
            load_day(
                lines_df.filter(upload_date().eqNullSafe(day)),
                _BATCH_PREFIXES[layout] + base_id,
            )

    def load_day(lines_df: DataFrame, batch_id: str) -> None:
        run_batch(
            warehouse,
            batch_id,
            run_ts,
            store_raw=lambda: write_parsed_lines(
                warehouse, lines_df, layout, batch_id, run_ts
            ),
        )

    drain(
        scan_file_stream(warehouse.spark, landing_dir, layout),
        checkpoint_dir,
        load_micro_batch,
    )


def _resolve_batch_id(
    spark: SparkSession, checkpoint_dir: str, day: date | None, micro_batch_id: int
) -> str:
    """Return a batch ID based on the upload date (yyyyMMdd) that is stable across retries.

    The first micro-batch with files for a date claims the plain ID. Later ones add their micro-batch
    ID as a suffix, because late files would be skipped under the ID of a completed batch.
    """
    base_id = f"{day:%Y%m%d}" if day else "undated"
    marker_dir = f"{checkpoint_dir}/upload_days/{base_id}"
    if not folders.list_child_names(spark, marker_dir):
        folders.touch(spark, f"{marker_dir}/{micro_batch_id}")
    return (
        base_id
        if folders.exists(spark, f"{marker_dir}/{micro_batch_id}")
        else f"{base_id}_{micro_batch_id:08d}"
    )
