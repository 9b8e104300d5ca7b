"""Orchestrate daily loads and backfills, from landing files to the daily rollup."""

import logging
import re
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame

from loopmart.operators.concurrency import run_concurrently
from loopmart.plans import batch as steps
from loopmart.plans.ingest import ingest_files
from loopmart.sources.landing import (
    filter_files_by_year,
    list_files,
    select_files_to_load,
    report_skipped_paths,
    resolve_years,
)
from loopmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class LoadStep(Enum):
    """The steps of a load, in execution order."""

    RAW = "raw"
    STAGING_AND_DIMENSIONS = "staging and dimensions"
    FACTS = "facts"
    ROLLUP = "rollup"


def run_load(
    landing: str,
    warehouse: Warehouse,
    batch_id: str,
    run_ts: datetime,
    *,
    files: DataFrame | None = None,
    memory: timedelta | None = None,
    stop_after: LoadStep | None = None,
) -> list[str]:
    """Load new and replaced files from the landing area as one batch and return the skipped paths.

    ``files`` restricts the run to a subset of the listing. A file is never reloaded unless
    ``memory``, the load history retention period, is set and has elapsed. To resume after a failure
    or ``stop_after``, call again with the same batch id. Rerunning a finished batch is a no-op.
    """

    def ingest() -> None:
        # A batch's file list is fixed once recorded. Files arriving later go into the next batch.
        if not warehouse.load_history.has_partition(batch_id):
            listing_df = (
                list_files(warehouse.spark, landing) if files is None else files
            )
            pending_files_df = select_files_to_load(
                listing_df, warehouse.load_history.read(), run_ts, memory
            )
            ingest_files(warehouse, landing, pending_files_df, batch_id, run_ts)

    _, skipped_paths = run_concurrently(
        warehouse.spark,
        lambda: run_batch(warehouse, batch_id, run_ts, ingest, stop_after),
        lambda: report_skipped_paths(warehouse.spark, landing),
    )
    return skipped_paths


def run_backfill(
    landing: str,
    warehouse: Warehouse,
    batch_id: str,
    run_ts: datetime,
    year_specs: Iterable[str],
) -> list[int]:
    """Load only the exports for the given years, specified as ``2018``, ``2020-2023`` or ``all``.

    Returns the resolved years, whether or not they have files.
    """
    listing_df = list_files(warehouse.spark, landing)
    years = resolve_years(year_specs, listing_df)
    run_load(
        landing,
        warehouse,
        batch_id,
        run_ts,
        files=filter_files_by_year(listing_df, years),
    )
    return years


def run_batch(
    warehouse: Warehouse,
    batch_id: str,
    run_ts: datetime,
    store_raw: Callable[[], None],
    stop_after: LoadStep | None = None,
) -> None:
    """Call ``store_raw`` to populate raw staging, then run the remaining steps for the batch.

    Each step reads the previous step's persisted output, so stopping between steps loses no data.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch_id):
        raise ValueError(
            f"{batch_id!r} is no batch id: use letters, digits, '_', '.' and '-'"
        )
    if warehouse.batches.is_finished(batch_id):
        log.info("batch %s has already finished", batch_id)
        return

    for step in _run_steps(warehouse, batch_id, run_ts, store_raw):
        log.info("batch %s: stored %s", batch_id, step.value)
        if step is stop_after:
            return
    warehouse.batches.finish(batch_id)


def _run_steps(
    warehouse: Warehouse, batch_id: str, run_ts: datetime, store_raw: Callable[[], None]
) -> Iterable[LoadStep]:
    """Run the steps in order, yielding each one after its output is written."""
    is_resumed = warehouse.batches.start(batch_id)
    warehouse.recover()
    store_raw()
    yield LoadStep.RAW
    batch = steps.read_batch(warehouse, batch_id, run_ts)
    has_inventory = warehouse.raw_inventory.has_partition(batch_id)
    if not batch.sample_dates and not has_inventory:
        return
    if is_resumed:
        steps.recover_staging(warehouse, batch)
    _, key_lookup = run_concurrently(
        warehouse.spark,
        lambda: steps.stage_readings(warehouse, batch),
        lambda: steps.merge_dimensions(
            warehouse, batch, always=is_resumed or has_inventory
        ),
    )
    yield LoadStep.STAGING_AND_DIMENSIONS
    steps.append_facts(warehouse, batch, key_lookup)
    yield LoadStep.FACTS
    steps.refresh_rollup(warehouse, batch)
    yield LoadStep.ROLLUP
