"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loopmart.plans.batch import batch_from_raw, merge_readings, stage_readings
from loopmart.queries.catalog import QUERIES
from loopmart.queries.inputs import RUN_TS, InputTables
from loopmart.sources.layouts import HOURLY_LAYOUT, LAYOUTS
from loopmart.sources.lines import parse_lines, split_rejects
from loopmart.warehouse.derived import BatchHistory, SingleLoad
from loopmart.warehouse.facts import derive_facts, roll_up
from tests.builders import final_plan, raw_readings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
LARGEST_COMPILED_METHOD_BYTES = 8000


def test_hot_key_readings_are_deduplicated_before_shuffle(spark, awkward_tables):
    plan = final_plan(
        InputTables(spark, awkward_tables).one_load.staging.select("avg_speed_mph")
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert "total_flow_veh" not in plan


@pytest.mark.parametrize("load", [SingleLoad, BatchHistory])
def test_daily_rollup_uses_one_shuffle_without_skew(spark, load):
    station_ids = F.explode(F.sequence(F.lit(1), F.lit(5000).cast("bigint")))
    raw_df = (
        raw_readings(spark, [{}]).withColumn("station_id", station_ids).repartition(2)
    )
    assert final_plan(load(raw_df).daily).count("Exchange hashpartitioning") == 1


def test_split_rejects_tokenizes_each_line_once(spark, sample_tables, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)
    parsed_df = parse_lines(
        InputTables(spark, sample_tables)["hour_lines"], HOURLY_LAYOUT
    )
    assert final_plan(split_rejects(parsed_df, HOURLY_LAYOUT)[1]).count("split(") == 1


@pytest.mark.parametrize(
    "name",
    ["wait_by_freeway_hour", "holiday_vs_normal", "day_vs_night", "district_summary"],
)
def test_views_scan_readings_once_and_avoid_shuffle_joins(spark, sample_tables, name):
    plan = final_plan(QUERIES[name](spark, sample_tables))
    assert len(re.findall(r"FileScan parquet \[[^\]]*sample_datetime", plan)) == 1
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|Cartesian|NestedLoop|Python", plan
    )
    assert "pct_observed" not in plan


def test_parsing_and_measure_codegen_stays_within_jit_limit(
    spark, sample_tables, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    inputs = InputTables(spark, sample_tables)
    facts_df = derive_facts(inputs.one_load.staging.selectExpr("*", "1 AS version_no"))
    dfs = [facts_df, roll_up(facts_df)]
    for layout in LAYOUTS:
        dfs += split_rejects(parse_lines(inputs["hour_lines"], layout), layout)
    for df in dfs:
        df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert 0 < max(map(int, method_sizes)) <= LARGEST_COMPILED_METHOD_BYTES


def test_merging_late_reading_does_not_shuffle_unchanged_rows(spark, warehouse):
    raw_df = raw_readings(
        spark, [{"station_id": station_id} for station_id in range(100)]
    )
    stage_readings(warehouse, batch_from_raw(raw_df, "b1", RUN_TS))
    merged_df = merge_readings(
        warehouse.staging, batch_from_raw(raw_df.limit(1), "b2", RUN_TS)
    )
    above_join, _, below_join = final_plan(merged_df).partition("LeftAnti")
    assert (
        above_join.index("Union") < above_join.index("Window")
        and "FileScan parquet" in below_join
    )
    assert not re.search("Window|Exchange", below_join.partition("FileScan parquet")[0])
    assert merged_df.count() == 100
