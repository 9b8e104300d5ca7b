"""Scalability tests for shuffle volume, intermediate row counts and rows per task."""

import re
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.operators.hour_sets import build_hour_sets, exclude_hour_sets
from loopmart.quality import station_records
from loopmart.queries.catalog import QUERIES
from loopmart.queries.duckdb_sql import build_sql
from loopmart.queries.inputs import INPUT_TABLES
from loopmart.sources.tables import PartitionedTable
from loopmart.streaming.staging import StagingStream
from loopmart.warehouse import derived, stations
from tests.builders import DEFAULT_READING, arrow_table, final_plan, raw_readings
from tests.compare import assert_matches_sql, assert_same_rows, connect


class CapturedWrite(NamedTuple):
    table: str
    rows: int
    shuffled: int
    plan: str


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by the exchanges in an executed physical plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def writes(monkeypatch):
    """Capture partitioned table writes and return a function that looks them up by table name."""
    captured = []
    original_writer = PartitionedTable._writer

    def writer_spy(table, df, prepartitioned, *args):
        probe_df = (
            df.select("*")
            if prepartitioned
            else df.hint("rebalance", *table.partition_by)
        )
        plan = final_plan(probe_df)
        shuffled = count_shuffled_rows(probe_df._jdf.queryExecution().executedPlan())
        captured.append(
            CapturedWrite(
                Path(table.path).name, len(probe_df.collect()), shuffled, plan
            )
        )
        return original_writer(table, df, prepartitioned, *args)

    monkeypatch.setattr(PartitionedTable, "_writer", writer_spy)
    return lambda table_name: [write for write in captured if write.table == table_name]


def make_full_day_readings(
    day: int, station_count: int = 10, **overrides
) -> list[dict]:
    return [
        {
            "station_id": station_id,
            "sample_datetime": datetime(2024, 1, day, hour),
            **overrides,
        }
        for station_id in range(station_count)
        for hour in range(24)
    ]


def run_and_verify_job(
    spark, folder: Path, name: str, readings: list[dict], **tables
) -> DataFrame:
    """Run a catalog job on the readings and assert that the result matches its reference SQL."""
    raw_rows = [
        DEFAULT_READING | {"file_row_number": i} | row for i, row in enumerate(readings)
    ]
    for table_name, schema in INPUT_TABLES.items():
        rows = raw_rows if table_name == "raw_readings" else tables.get(table_name, [])
        pq.write_table(arrow_table(schema, rows), folder / f"{table_name}.parquet")
    result_df = QUERIES[name](spark, str(folder))
    assert_matches_sql(result_df, connect(folder), build_sql(name))
    return result_df


def test_hour_sets_match_only_their_exact_timestamps(spark):
    days = ["1969-12-31", "2024-03-10", "2024-11-03"]
    times = ["00:00", "01:00", "02:00", "02:00:00.000001", "02:30", "03:00", "23:00"]
    timestamps = [f"{day} {time}" for day in days for time in times]
    rows = [
        {"station_id": i, "sample_datetime": ts} for i in (1, 2) for ts in timestamps
    ]
    df = raw_readings(spark, rows)
    in_set = F.col("file_row_number") % 2 == 0
    assert_same_rows(
        exclude_hour_sets(df, build_hour_sets(df.filter(in_set))), df.filter(~in_set)
    )


def test_late_readings_are_compared_with_stored_data_at_day_grain(
    spark, tmp_path, writes, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    timestamps = ["2024-01-01 07:00", "2024-01-01 07:30"]
    late_rows = [{"ingest_batch_id": "b2", "sample_datetime": ts} for ts in timestamps]
    run_and_verify_job(
        spark,
        tmp_path,
        "hourly_facts_incremental",
        [*make_full_day_readings(1), *late_rows],
    )
    last_write = writes("hourly_facts")[-1]
    assert last_write.rows == 1 and last_write.shuffled < 20


@pytest.mark.parametrize(("limit_bytes", "shuffled"), [(1000, 48), (0, 48 + 240)])
def test_resent_days_shuffle_staged_rows_at_most_once(
    spark, tmp_path, writes, monkeypatch, configure, limit_bytes, shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("loopmart.plans.batch.BROADCAST_LIMIT_BYTES", limit_bytes)
    resent = make_full_day_readings(
        1, station_count=2, ingest_batch_id="b2", samples=None
    )
    run_and_verify_job(
        spark, tmp_path, "staging_merge", [*make_full_day_readings(1), *resent]
    )
    assert [write.shuffled for write in writes("staging")] == [240, shuffled]


def capture_inputs(monkeypatch, module, func_name: str) -> list[DataFrame]:
    """Spy on a module's function and return a list that collects each call's input DataFrame."""
    captured = []
    original_func = getattr(module, func_name)

    def spy(df, *args):
        captured.append(df)
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return captured


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def even_readings(spark, monkeypatch) -> list[dict]:
    """Return readings with unique stations and timestamps that fill four 50-row tasks per core."""
    monkeypatch.setattr("loopmart.operators.packing.MAX_ROWS_PER_TASK", 50)
    return [
        {"station_id": i, "sample_datetime": datetime(2024, 1, 1, microsecond=i)}
        for i in range(200 * spark.sparkContext.defaultParallelism)
    ]


def test_flow_conservation_scales_task_count_with_input_size(
    spark, tmp_path, monkeypatch, even_readings
):
    clustered_dfs = capture_inputs(monkeypatch, derived, "latest_readings")
    base_row = DEFAULT_READING | {
        "meta_effective_date": "2023-01-01",
        "station_type": "ML",
    }
    inventory = [base_row | {"station_id": i, "abs_pm": i} for i in range(3)]
    run_and_verify_job(
        spark, tmp_path, "flow_conservation", even_readings, raw_station_meta=inventory
    )
    assert max_partition_rows(*clustered_dfs) < 100


def test_anomaly_detection_scales_task_count_with_input_size(
    spark, tmp_path, monkeypatch, even_readings
):
    clustered_dfs = capture_inputs(monkeypatch, derived, "latest_readings")
    baseline = [
        {"sample_datetime": datetime(2024, 1, 1, 7, minute)} for minute in range(1, 11)
    ]
    readings = [*even_readings, *baseline, {"avg_speed_mph": 10}]
    assert run_and_verify_job(spark, tmp_path, "speed_anomalies", readings).count() == 1
    assert max_partition_rows(*clustered_dfs) < 100


def test_station_history_ranks_days_instead_of_readings(spark, tmp_path, monkeypatch):
    ranking_inputs = capture_inputs(monkeypatch, stations, "latest_per_key")
    readings = [
        *make_full_day_readings(1),
        *make_full_day_readings(2, ingest_batch_id="b2", freeway=8),
    ]
    assert (
        run_and_verify_job(spark, tmp_path, "station_history", readings).count() == 20
    )
    assert [df.count() for df in ranking_inputs] == [20]


def test_corrections_audit_scales_task_count_with_input_size(
    spark, tmp_path, monkeypatch, even_readings
):
    clustered_dfs = capture_inputs(monkeypatch, derived, "latest_readings_per_batch")
    readings = [*even_readings, {}, {"ingest_batch_id": "b2", "total_flow_veh": 9}]
    assert (
        run_and_verify_job(spark, tmp_path, "unapplied_corrections", readings).count()
        == 1
    )
    assert max_partition_rows(*clustered_dfs) < 100


def test_corridor_windows_aggregate_readings_only_in_bounded_tasks(
    spark, tmp_path, writes, even_readings
):
    run_and_verify_job(spark, tmp_path, "stream_corridor_windows", even_readings)
    [hours_write], [windows_write] = writes("station_hours"), writes("windows")
    for write in (hours_write, windows_write):
        assert "Aggregate" not in re.split(r"\bExchange", write.plan)[-1]
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    assert re.search(
        rf"hashpartitioning\(station_id#\w+, {num_tasks}\)", windows_write.plan
    )


def test_inventory_conflicts_rank_days_instead_of_readings(
    spark, tmp_path, monkeypatch
):
    ranking_inputs = capture_inputs(monkeypatch, stations, "latest_per_key")
    inventory = [DEFAULT_READING | {"meta_effective_date": "2023-01-01"}]
    readings = [
        *make_full_day_readings(1),
        {"sample_datetime": "2024-01-01 23:00", "freeway": None},
    ]
    run_and_verify_job(
        spark, tmp_path, "metadata_conflicts", readings, raw_station_meta=inventory
    )
    assert [df.count() for df in ranking_inputs] == [11]


def test_station_merge_ranks_days_instead_of_readings(spark, tmp_path, monkeypatch):
    relocated = {"sample_datetime": "2024-01-01 23:00", "freeway": 8}
    run_and_verify_job(
        spark, tmp_path, "station_profiles", [*make_full_day_readings(1), relocated, {}]
    )
    ranking_inputs = capture_inputs(monkeypatch, stations, "latest_per_key")
    merged_df = QUERIES["station_version_merge"](spark, str(tmp_path))
    assert_same_rows(merged_df.filter("freeway = 8").select("station_nk"), [(1,)])
    assert [df.count() for df in ranking_inputs] == [11]


def test_restatement_feed_does_not_shuffle_stored_readings_for_resent_days(
    spark, tmp_path, writes, monkeypatch
):
    monkeypatch.setattr("loopmart.plans.batch.BROADCAST_LIMIT_BYTES", 1000)
    resent = make_full_day_readings(
        1, station_count=2, ingest_batch_id="b2", total_flow_veh=9
    )
    run_and_verify_job(
        spark, tmp_path, "daily_restatement_feed", [*make_full_day_readings(1), *resent]
    )
    assert [write.shuffled for write in writes("readings")] == [240, 48]


def test_staging_stream_scans_micro_batch_twice(spark, tmp_path):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    raw_df = raw_readings(spark, make_full_day_readings(1))
    job = StagingStream(spark, str(tmp_path))
    job.apply(raw_df, 0)
    job.apply(raw_df.mapInArrow(count_rows, raw_df.schema), 1)
    assert scanned_rows.value == 2 * 240
    assert_same_rows(job.read().groupBy("copies").count(), [(2, 240)])


def test_station_periods_index_day_segments_instead_of_readings(
    spark, tmp_path, monkeypatch
):
    indexing_inputs = capture_inputs(monkeypatch, station_records, "with_position")
    readings = [
        *make_full_day_readings(1),
        *make_full_day_readings(2),
        {"freeway": None},
    ]
    assert (
        run_and_verify_job(spark, tmp_path, "station_periods", readings).count() == 12
    )
    assert indexing_inputs[0].count() == 22


def test_anomaly_detection_shuffles_each_reading_once(
    spark, tmp_path, configure, even_readings
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    speeds = [
        10,
        60.01,
        60.03,
        60.05,
        60.07,
        60.11,
        60.13,
        60.17,
        60.19,
        9999.99,
        0,
        None,
    ]
    readings = even_readings + [
        {"sample_datetime": datetime(2024, 1, 1, 7, minute), "avg_speed_mph": speed}
        for minute, speed in enumerate(speeds)
    ]
    anomalies_df = run_and_verify_job(spark, tmp_path, "speed_anomalies", readings)
    [row] = anomalies_df.collect()
    assert [str(value) for value in row[2:]] == ["10.00", "60.07", "0.06", "50.07"]
    assert count_shuffled_rows(
        anomalies_df._jdf.queryExecution().executedPlan()
    ) == len(readings)


def test_corrections_audit_compares_resent_hours_in_bounded_tasks(
    spark, tmp_path, configure, even_readings
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    resent = [
        row | {"ingest_batch_id": "b2", "total_flow_veh": 9} for row in even_readings
    ]
    unapplied_df = run_and_verify_job(
        spark, tmp_path, "unapplied_corrections", [*even_readings, *resent]
    )
    assert unapplied_df.count() == len(resent)
    assert max_partition_rows(unapplied_df) < 50


def test_inventory_conflicts_rank_one_row_per_station_and_file(
    spark, tmp_path, monkeypatch
):
    ranking_inputs = capture_inputs(monkeypatch, stations, "latest_per_key")
    inventory = [DEFAULT_READING | {"meta_effective_date": "2023-01-01"}]
    month_rows = [
        row
        for day in range(1, 32)
        for row in make_full_day_readings(day, station_count=2)
    ]
    run_and_verify_job(
        spark, tmp_path, "metadata_conflicts", month_rows, raw_station_meta=inventory
    )
    assert [df.count() for df in ranking_inputs] == [2]


def test_preaggregated_profiles_order_by_timestamp_then_line_number(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "1970-04-10 23:59:59.999999",
        "1970-04-11",
    ]
    cases = [
        (ts, line_no)
        for ts in timestamps
        for line_no in (0, 2**20 - 1, 2**20, 2**40 + 5)
    ]
    columns = ("station_id", "sample_datetime", "file_row_number", "freeway")
    rows = [
        dict(zip(columns, (station_id, *values)))
        for station_id, (ts, line_no) in enumerate(cases)
        for values in [
            (ts, line_no, 8),
            (ts, line_no - 1, 5),
            ("1969-12-30", line_no + 1, 5),
        ]
    ]
    profiles_df = stations.station_profiles(raw_readings(spark, rows))
    assert_same_rows(profiles_df.groupBy("freeway").count(), [(8, len(cases))])


def test_station_merge_collapses_days_within_file_before_ranking(
    spark, tmp_path, monkeypatch
):
    month_rows = [
        row
        for day in range(1, 32)
        for row in make_full_day_readings(day, station_count=2)
    ]
    relocated = {"sample_datetime": "2024-01-31 23:00", "freeway": 8}
    run_and_verify_job(spark, tmp_path, "station_profiles", [*month_rows, relocated])
    ranking_inputs = capture_inputs(monkeypatch, stations, "latest_per_key")
    merged_df = QUERIES["station_version_merge"](spark, str(tmp_path))
    assert_same_rows(merged_df.select("station_nk", "freeway"), [(0, 5), (1, 8)])
    assert [df.count() for df in ranking_inputs] == [3]


def test_multi_day_restatement_shuffles_stored_rows_only_for_dates_over_broadcast_limit(
    spark, tmp_path, writes, monkeypatch
):
    # This limit fits four station-days per broadcast.
    monkeypatch.setattr("loopmart.plans.batch.BROADCAST_LIMIT_BYTES", 256)
    stored = [row for day in (1, 2, 3, 4) for row in make_full_day_readings(day)]
    resent = [
        row
        for day, station_count in {1: 2, 2: 2, 3: 2, 4: 5, 5: 1}.items()
        for row in make_full_day_readings(
            day, station_count, ingest_batch_id="b2", total_flow_veh=9
        )
    ]
    run_and_verify_job(spark, tmp_path, "daily_restatement_feed", stored + resent)
    write_metrics = [(write.rows, write.shuffled) for write in writes("readings")[1:]]
    assert write_metrics == [(480, 96), (264, 72), (240, 120 + 240)]
