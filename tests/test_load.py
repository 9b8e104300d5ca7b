"""End-to-end load tests, from files to reports, using three batches of synthetic files."""

import logging
import re
import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from loopmart.functions.measures import DelayModel
from loopmart.plans.batch import batch_from_raw
from loopmart.plans.load import LoadStep, run_backfill, run_load
from loopmart.quality.integrity import broken_rules
from loopmart.quality.load_checks import log_row_counts
from loopmart.warehouse.star import Scope, Star
from loopmart.warehouse.store import Warehouse
from tests.builders import (
    write_landing_file,
    simulate_uncommitted_append,
    raw_readings,
)
from tests.compare import assert_same_rows, collect_rows

# Covers a superseded line, per-lane fields, a ramp, a missing district, a missing freeway,
# a date outside the calendar range, and four invalid lines.
FIRST_DAY = """\
01/01/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,13
01/01/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,26
01/01/2024 22:00:00,101,11,5,"N",ML,1,360,100,1300,.05,52
01/02/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.2,13,650,.2,13
01/01/2024 07:00:00,102,11,5,N,OR,,120,100,400,NULL,null
01/01/2024 07:00:00,103,,8,E,ML,1,360,100,1300,.05,52
01/01/2024 07:00:00,104,11,,N,ML,1,360,100,1300,.05,52
12/31/2014 07:00:00,101,11,5,N,ML,1,360,100,1300,.05,52
not a time,101,11,5,N,ML,1,360,100,1300,.05,52
01/01/2024 08:00:00,,11,5,N,ML,1,360,100,1300,.05,52
01/01/2024 09:00:00,101,11,5,N,ML,1000,360,100,1300,.05,52
01/01/2024 10:00:00,101,11,5,NORTH,ML,1,360,100,1300,.05,52
"""
CORRECTION_AND_LATE_HOUR = """\
01/01/2024 07:00:00,101,11,5,N,ML,1,360,100,1300,.1,52
01/01/2024 08:00:00,101,11,5,N,ML,1,360,100,1300,.1,26
"""
NEW_LANE_TYPE = "01/02/2024 07:00:00,101,11,5,N,HV,1,360,100,1300,.2,13\n"

FILE = "hourly/d11_text_station_hour_2024_01.txt.gz"
TABLES = (
    "raw_readings",
    "quarantine",
    "staging",
    "stations",
    "freeways",
    "facts",
    "daily",
)
ROW_COUNTS_AFTER_FIRST_DAY = (8, 4, 7, 4, 2, 6, 5)


def run_daily_load(landing, warehouse, day, **options):
    run_load(landing, warehouse, f"b{day}", datetime(2024, 2, day), **options)


def sizes(warehouse):
    return tuple(getattr(warehouse, name).read().count() for name in TABLES)


def lost_day(folder, _):
    return ["sample_date=2024-01-01"] if folder.endswith("/staging") else []


def test_resumed_run_restores_staging_partition_lost_in_crash(
    spark, landing, warehouse, tmp_path
):
    write_landing_file(landing, FILE, FIRST_DAY)
    run_daily_load(landing, warehouse, 1)
    write_landing_file(landing, FILE, CORRECTION_AND_LATE_HOUR)
    run_daily_load(landing, warehouse, 2, stop_after=LoadStep.RAW)
    crashed = Warehouse(
        spark, shutil.copytree(warehouse.root, f"{tmp_path}/copy", ignore=lost_day)
    )
    for target in (warehouse, crashed):
        run_daily_load(landing, target, 2)
    assert_same_rows(crashed.staging.read(), warehouse.staging.read())


def test_retry_is_idempotent_when_run_fails_before_recording_files(
    landing, warehouse, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("lost")

    write_landing_file(landing, FILE, FIRST_DAY)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("loopmart.plans.ingest.record_loaded", raise_os_error)
        run_daily_load(landing, warehouse, 1)
    run_daily_load(landing, warehouse, 1)
    assert sizes(warehouse) == ROW_COUNTS_AFTER_FIRST_DAY


def test_inventory_only_load_enriches_stations(landing, warehouse):
    write_landing_file(landing, FILE, NEW_LANE_TYPE)
    run_daily_load(landing, warehouse, 1)
    inventory = "header\n101" + "\t" * 12 + "4\tMain St\n999"
    write_landing_file(landing, "meta/d11_text_meta_2024_01_06.txt", inventory)
    run_daily_load(landing, warehouse, 2)
    stations_df = warehouse.stations.read().select(
        "station_nk", "lane_count", "station_name"
    )
    assert collect_rows(stations_df) == [(101, 4, "Main St")]


def test_backfill_reads_only_requested_years(landing, warehouse):
    write_landing_file(landing, FILE, NEW_LANE_TYPE)
    write_landing_file(landing, FILE.replace("2024", "2019"), FIRST_DAY)
    years = run_backfill(landing, warehouse, "b1", datetime(2024, 2, 1), ["2023-2024"])
    assert years == [2023, 2024]
    assert collect_rows(warehouse.load_history.read().select("file_name")) == [(FILE,)]
    assert warehouse.facts.read().count() == 1


def test_batch_id_must_be_valid_directory_name(landing, warehouse):
    with pytest.raises(ValueError, match="no batch id"):
        run_load(landing, warehouse, "../b1", datetime(2024, 2, 1))


def test_hidden_files_are_reported_as_skipped(landing, warehouse, caplog):
    for name in (
        FILE,
        "hourly/_resent/c.txt",
        "hourly/x/y/.d.txt",
        "hourly/_resent/_e.txt",
    ):
        write_landing_file(landing, name, NEW_LANE_TYPE)
    write_landing_file(landing, "hourly/_SUCCESS", "")
    skipped = run_load(landing, warehouse, "b1", datetime(2024, 2, 1))
    assert skipped == [
        f"file:{landing}/hourly/{name}" for name in ("_resent", "x/y/.d.txt")
    ]
    assert (
        "hourly/_resent" in caplog.text and warehouse.raw_readings.read().count() == 1
    )


def test_retry_after_failed_fact_append_adds_no_duplicates(
    spark, landing, warehouse, tmp_path
):
    write_landing_file(landing, FILE, FIRST_DAY)
    run_daily_load(landing, warehouse, 1, stop_after=LoadStep.STAGING_AND_DIMENSIONS)
    crashed = Warehouse(spark, shutil.copytree(warehouse.root, f"{tmp_path}/copy"))
    run_daily_load(landing, warehouse, 1)
    simulate_uncommitted_append(crashed.facts.path, warehouse.facts.path)
    run_daily_load(landing, crashed, 1)
    assert_same_rows(crashed.facts.read(), warehouse.facts.read())


def test_reopened_warehouse_retains_delay_model(spark, landing, tmp_path):
    root = str(tmp_path / "warehouse")
    custom_model = DelayModel(free_flow_mph=Decimal("52.5"))
    for day, model in ((1, custom_model), (2, None)):
        write_landing_file(
            landing, FILE, NEW_LANE_TYPE.replace("01/02", f"01/0{day}") * day
        )
        run_daily_load(landing, Warehouse(spark, root, model), day)
    speeds_df = Warehouse(spark, root).facts.read().select("free_flow_speed_mph")
    assert collect_rows(speeds_df) == [(Decimal("52.5"),)] * 2
    with pytest.raises(ValueError, match="rebuild"):
        Warehouse(spark, root, DelayModel())


def test_district_scope_uses_latest_version_of_reading(landing, warehouse):
    write_landing_file(
        landing, FILE, NEW_LANE_TYPE + NEW_LANE_TYPE.replace(",11,", ",7,")
    )
    run_daily_load(landing, warehouse, 1)
    assert [Star(warehouse, Scope(districts=[d])).raw.count() for d in (7, 11)] == [
        2,
        0,
    ]
