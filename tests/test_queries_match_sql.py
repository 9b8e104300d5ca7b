"""Test that deterministic built-in queries return the same rows as their reference SQL."""

import pytest

from loopmart.queries import maintenance
from loopmart.queries.catalog import QUERIES
from loopmart.queries.duckdb_sql import build_sql
from tests.compare import assert_matches_sql, connect, collect_rows


@pytest.fixture(scope="module")
def results_as_large_batches(spark, data_dir, run_selected):
    """Run the selected queries with dates split across tasks and batch key broadcasts disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("loopmart.plans.batch.BROADCAST_LIMIT_BYTES", 0)
        patch.setattr("loopmart.operators.packing.MIN_ROWS_PER_TASK", 500)
        return run_selected(
            test_large_batch_plan, lambda name: QUERIES[name](spark, data_dir)
        )


@pytest.mark.parametrize(
    "name", ["staging_merge", "hourly_facts", "hourly_facts_incremental"]
)
def test_large_batch_plan(results_as_large_batches, data_dir, name):
    assert_matches_sql(
        results_as_large_batches[name].result(), connect(data_dir), build_sql(name)
    )


def test_station_merge_preserves_existing_keys_and_assigns_higher_keys(spark, data_dir):
    conn = connect(data_dir)
    merged_df = maintenance.station_version_merge(spark, data_dir)
    assert_matches_sql(
        merged_df.drop("station_sk"), conn, build_sql("merged_station_versions")
    )

    existing_keys = dict(
        conn.sql("SELECT station_sk, station_nk FROM station_dim").fetchall()
    )
    merged_keys = dict(collect_rows(merged_df.select("station_sk", "station_nk")))
    assert len(merged_keys) == merged_df.count()
    assert existing_keys.items() <= merged_keys.items()
    assert min(merged_keys.keys() - existing_keys.keys()) > max(existing_keys)


def test_freeway_merge_is_insert_only(spark, data_dir):
    conn = connect(data_dir)
    merged_df = maintenance.freeway_merge(spark, data_dir)
    assert_matches_sql(
        merged_df.drop("freeway_sk", "district"), conn, build_sql("merged_freeways")
    )
    assert_matches_sql(
        merged_df.filter("NOT is_new").drop("is_new"), conn, "SELECT * FROM freeway_dim"
    )

    [(max_existing_key,)] = conn.sql(
        "SELECT max(freeway_sk) FROM freeway_dim"
    ).fetchall()
    active_freeways = conn.sql(
        f"""SELECT freeway, direction_of_travel, district
            FROM ({build_sql("merged_station_versions")}) WHERE is_current"""
    ).fetchall()
    new_rows = merged_df.filter("is_new").collect()
    assert len(
        {r.freeway_sk for r in new_rows if r.freeway_sk > max_existing_key}
    ) == len(new_rows)
    assert all(
        (r.freeway_number, r.direction_of_travel, r.district) in active_freeways
        for r in new_rows
    )


@pytest.mark.parametrize("name", ["station_bottlenecks", "current_version_bottlenecks"])
def test_bottlenecks_are_sorted_by_delay_descending(spark, sample_tables, name):
    delays = [
        row.sum_delay_veh_hours for row in QUERIES[name](spark, sample_tables).collect()
    ]
    assert delays and delays == sorted(delays, reverse=True)
