"""Test that streams handle late data, restarts and replayed batches without loss or duplication."""

from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from loopmart.streaming.alerts import AlertStream
from loopmart.streaming.day_totals import DayTotalsStream
from loopmart.streaming.drain import read_raw_stream
from loopmart.streaming.file_load import run_stream
from loopmart.streaming.road_windows import RoadWindowStream
from loopmart.streaming.staging import StagingStream
from loopmart.streaming.status_board import StatusBoardStream
from loopmart.warehouse.seeds import build_district_dimension
from loopmart.warehouse.store import Warehouse
from tests.builders import (
    copy_with_interrupted_swap,
    write_landing_file,
    simulate_uncommitted_append,
    list_parquet_files,
    raw_readings,
)
from tests.compare import assert_same_rows, collect_rows

MIDNIGHT = datetime(2024, 3, 10)


def timestamp_at(hours):
    return MIDNIGHT + timedelta(hours=hours)


def make_slow_readings(spark, hours, speed=20):
    return raw_readings(
        spark,
        [{"sample_datetime": timestamp_at(h), "avg_speed_mph": speed} for h in hours],
    )


def test_stale_duplicates_are_counted_once_and_do_not_overwrite_latest(spark, tmp_path):
    job = StagingStream(spark, str(tmp_path))
    job.apply(raw_readings(spark, [{"avg_speed_mph": None}]), 0)
    stale_df = raw_readings(spark, [{"ingest_ts": "2020-01-01"}] * 2)
    job.apply(stale_df, 1)
    job.apply(stale_df, 1)
    assert collect_rows(job.read().select("avg_speed_mph", "copies")) == [(None, 3)]


def test_daily_totals_add_late_hours_once_and_ignore_corrections(spark, tmp_path):
    job = DayTotalsStream(spark, str(tmp_path))
    job.apply(raw_readings(spark, [{"sample_datetime": timestamp_at(7)}]), 0)
    overrides = {"ingest_batch_id": "b2", "total_flow_veh": 100}
    late_df = raw_readings(
        spark, [overrides | {"sample_datetime": timestamp_at(hour)} for hour in (2, 7)]
    )
    job.apply(late_df, 1)
    job.apply(late_df, 1)
    totals_df = job.read().select(
        "hours_observed", "total_flow_veh", "last_batch_id", "late_hours"
    )
    assert collect_rows(totals_df) == [(2, 1400, "b2", 1)]


def test_late_reading_updates_windows_starting_on_previous_day(spark, tmp_path):
    job = RoadWindowStream(spark, str(tmp_path))
    job.apply(
        raw_readings(spark, [{"station_id": 2, "sample_datetime": timestamp_at(-2)}]), 0
    )
    job.apply(make_slow_readings(spark, [0.5]), 1)
    job.apply(make_slow_readings(spark, [0.5]), 1)
    assert_same_rows(
        job.read().select("window_start", "stations", "congested_stations"),
        [
            (timestamp_at(-4), 1, 0),
            (timestamp_at(-3), 1, 0),
            (timestamp_at(-2), 2, 1),
            (timestamp_at(-1), 1, 1),
            (timestamp_at(0), 1, 1),
        ],
    )


def test_late_reading_merges_two_multi_day_congestion_alerts(spark, tmp_path):
    job = AlertStream(spark, str(tmp_path))
    job.apply(
        make_slow_readings(spark, [-95, -94, *range(-90, 0), *range(1, 90), 200]), 0
    )
    assert job.read().count() == 3
    job.apply(make_slow_readings(spark, [0], speed=5), 1)
    job.apply(make_slow_readings(spark, [0], speed=5), 1)
    assert_same_rows(
        job.read(),
        [
            (1, timestamp_at(-95), timestamp_at(-94), 2, 20),
            (1, timestamp_at(-90), timestamp_at(89), 180, 5),
        ],
    )


@pytest.mark.parametrize(("kind", "rows"), [(RoadWindowStream, 12), (AlertStream, 3)])
def test_streams_handle_extreme_timestamps(spark, tmp_path, kind, rows):
    start_times = (datetime.min, datetime(1582, 10, 10), datetime(9999, 12, 31, 22))
    job = kind(spark, str(tmp_path))
    for batch_id in range(2):
        timestamps = [start + timedelta(hours=batch_id) for start in start_times]
        readings = [{"sample_datetime": ts, "avg_speed_mph": 20} for ts in timestamps]
        job.apply(raw_readings(spark, readings), batch_id)
    assert job.read().count() == rows


def test_status_board_preserves_state_across_restarts(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "board")
    batches = (
        [
            {"sample_datetime": timestamp_at(30)},
            {"station_id": 2, "sample_datetime": timestamp_at(6)},
        ],
        [
            {"sample_datetime": timestamp_at(0), "district": 4},
            {"station_id": 3, "sample_datetime": timestamp_at(5)},
        ],
        [{"sample_datetime": "2036-01-01"}],
    )
    for rows in batches:
        raw_readings(spark, rows).write.mode("append").parquet(input_dir)
        job = StatusBoardStream(spark, output_dir, build_district_dimension(spark))
        job.consume(read_raw_stream(spark, input_dir))
    assert_same_rows(
        job.read().select(
            "station_id", "first_sample", "last_sample", "district", "is_silent"
        ),
        [
            (1, timestamp_at(0), timestamp_at(30), 11, False),
            (2, timestamp_at(6), timestamp_at(6), 11, False),
            (3, timestamp_at(5), timestamp_at(5), 11, True),
        ],
    )


def test_file_stream_recovers_from_crash_and_ingests_late_files(
    landing, warehouse, tmp_path, monkeypatch
):
    def write_hourly_file(day, name, hour):
        line = f"03/10/2024 0{hour}:00:00,1,11,5,N,ML,1,1,1,100,.1,26"
        write_landing_file(landing, f"hourly/{day}/{name}", line)

    def process_available_files():
        run_stream(landing, warehouse, str(tmp_path / "progress"), MIDNIGHT)

    def simulate_crash(*_):
        raise OSError("lost")

    process_available_files()
    write_hourly_file("2024-04-02", "a.txt", 1)
    write_hourly_file("2024-04-03", "a.txt", 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("loopmart.plans.batch.refresh_rollup", simulate_crash)
        process_available_files()
    process_available_files()
    write_hourly_file("2024-04-03", "straggler.txt", 3)
    process_available_files()

    assert_same_rows(
        warehouse.facts.read().select("hour_sk", "ingest_batch_id"),
        [(1, "20240402"), (2, "20240403"), (3, "20240403_00000001")],
    )
    assert warehouse.raw_readings.read().count() == 3
    assert collect_rows(warehouse.daily.read().select("total_flow_veh")) == [(300,)]
    files_before = list_parquet_files(warehouse.root)
    process_available_files()
    assert list_parquet_files(warehouse.root) == files_before


def test_file_stream_retries_failed_inventory_first_and_loads_station_names(
    landing, warehouse, tmp_path, monkeypatch
):
    def process_available_files():
        run_stream(landing, warehouse, str(tmp_path / "progress"), MIDNIGHT)

    inventory = "header\n1" + "\t" * 12 + "4\tMain St"
    write_landing_file(
        landing, "meta/2024-04-02/d11_text_meta_2024_01_06.txt", inventory
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            "loopmart.plans.batch.merge_dimensions", Mock(side_effect=OSError("lost"))
        )
        process_available_files()
    write_landing_file(
        landing,
        "hourly/2024-04-02/a.txt",
        "03/10/2024 01:00:00,1,11,5,N,ML,1,1,1,100,.1,26",
    )
    process_available_files()

    stations_df = warehouse.stations.read().select(
        "station_nk", "lane_count", "station_name"
    )
    assert collect_rows(stations_df) == [(1, 4, "Main St")]
    assert (warehouse.raw_inventory.read().count(), warehouse.facts.read().count()) == (
        1,
        1,
    )


def test_daily_totals_recover_from_uncommitted_append(spark, tmp_path):
    completed_job, crashed_job = (
        DayTotalsStream(spark, str(tmp_path / name)) for name in "ab"
    )
    completed_job.apply(make_slow_readings(spark, [7]), 0)
    simulate_uncommitted_append(
        f"{tmp_path}/b/counted_hours", f"{tmp_path}/a/counted_hours"
    )
    crashed_job.apply(make_slow_readings(spark, [7]), 0)
    assert_same_rows(crashed_job.read(), completed_job.read())


def test_file_stream_recovers_from_uncommitted_append_and_reports_hidden_files(
    spark, landing, warehouse, tmp_path
):
    for name in ("a.txt", "_resent/b.txt"):
        write_landing_file(
            landing, f"hourly/{name}", "03/10/2024 01:00:00,1,11,5,N,ML,1,1,1,100,.1,26"
        )
    run_stream(landing, warehouse, str(tmp_path / "progress"), MIDNIGHT)
    crashed_warehouse = Warehouse(spark, str(tmp_path / "crashed"))
    simulate_uncommitted_append(crashed_warehouse.facts.path, warehouse.facts.path)
    [skipped_path] = run_stream(
        landing, crashed_warehouse, f"{crashed_warehouse.root}/progress", MIDNIGHT
    )
    assert crashed_warehouse.facts.read().count() == 1 and skipped_path.endswith(
        "/hourly/_resent"
    )


def test_restarted_stream_recovers_partition_after_interrupted_swap(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "staging")
    make_slow_readings(spark, [1]).write.parquet(input_dir)
    StagingStream(spark, output_dir).consume(read_raw_stream(spark, input_dir))
    missing_partition = f"readings/sample_date={MIDNIGHT:%F}"
    job = StagingStream(
        spark,
        copy_with_interrupted_swap(output_dir, tmp_path / "copy", missing_partition),
    )
    make_slow_readings(spark, [2]).write.mode("append").parquet(input_dir)
    job.consume(read_raw_stream(spark, input_dir))
    assert_same_rows(
        job.read().select("sample_datetime", "copies"),
        [(timestamp_at(1), 1), (timestamp_at(2), 1)],
    )
