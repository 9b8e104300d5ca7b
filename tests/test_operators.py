"""Test generic operators against brute-force results on data that forces distributed execution."""

import math
import random
import re
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from loopmart.functions.geo import EARTH_RADIUS_MI
from loopmart.operators.clustering import repartition_unless_skewed
from loopmart.operators.components import with_component
from loopmart.operators.materialize import broadcast_if_small, get_shared_dir
from loopmart.operators.merge import assign_surrogate_keys, upsert
from loopmart.operators.packing import reduce_by_date
from loopmart.operators.proximity import with_proximity_group
from loopmart.operators.ranking import with_quantile, with_running_totals
from tests.builders import final_plan, table
from tests.compare import assert_same_rows, collect_rows


def integers(spark, column_names, rows):
    return table(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def group_by_label(labelled_members):
    """Group (member, label) pairs into sets of members that share a label."""
    members = defaultdict(set)
    for member, label in labelled_members:
        members[label].add(member)
    return {frozenset(group) for group in members.values()}


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {frozenset(members) for members in components.values()}


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(0)
    amounts = {
        key: [rng.randrange(9) for _ in range(size)]
        for key, size in enumerate([3, 500, 1])
    }
    rows = [
        (key, *entry) for key, values in amounts.items() for entry in enumerate(values)
    ]
    totals_df = with_running_totals(
        integers(spark, "key at n", rows), ["key"], ["at"], ["n"]
    )

    assert totals_df.filter("key = 1").select("_slice").distinct().count() > 1
    assert_same_rows(
        totals_df.select("key", "at", "n_before", "n_total"),
        [
            (key, index, sum(amounts[key][:index]), sum(amounts[key]))
            for key, index, _ in rows
        ],
    )


@pytest.mark.parametrize("percent", [50, 85, 95])
def test_weighted_quantile_matches_quantile_of_expanded_values(spark, percent):
    rng = random.Random(percent)
    rows = [
        (key, rng.randrange(9), rng.randint(1, 4))
        for key in range(30)
        for _ in range(key + 1)
    ]
    df = with_quantile(
        integers(spark, "key value n", rows), ["key"], "value", percent, "q", "n"
    )
    for key, quantile in collect_rows(df.select("key", "q").distinct()):
        values = sorted(
            value for k, value, weight in rows if k == key for _ in range(weight)
        )
        assert quantile == values[-(-percent * len(values) // 100) - 1]


@pytest.fixture
def positions():
    """Positions for two keys whose runs (max gap 3) span several blocks; one key has no breaks."""
    rng = random.Random(0)
    return {
        key: list(accumulate((rng.choice(steps) for _ in range(1500)), initial=-1000))
        for key, steps in enumerate([[1, 2, 3], [1, 3, 3, 3, 4]])
    }


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**40), 2**40), 1500)
    edges = [
        *pairwise(nodes[:600]),
        *[(nodes[600], leaf) for leaf in nodes[600:1000]],
        *[tuple(rng.choices(nodes[1000:], k=2)) for _ in range(200)] * 2,
    ]
    components_df = with_component(
        integers(spark, "node", zip(nodes)),
        integers(spark, "src dst", edges),
        edges_per_task,
    )
    assert group_by_label(collect_rows(components_df)) == brute_force_components(
        nodes, edges
    )


@pytest.mark.parametrize("witnesses", [1, 32])
def test_proximity_groups_match_brute_force(spark, witnesses):
    def haversine_miles(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a[2:]), map(
            math.radians, b[2:]
        )
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
        )
        lat_term = math.sin((lat_a - lat_b) / 2) ** 2
        return 2 * EARTH_RADIUS_MI * math.asin(math.sqrt(lat_term + lon_term))

    rng = random.Random(0)
    centers = [
        (32.7 + rng.uniform(0, 0.12), -117 + rng.uniform(0, 0.12)) for _ in range(40)
    ]
    coords = [
        (lat + rng.gauss(0, 0.001), lon + rng.gauss(0, 0.001))
        for lat, lon in centers * 20
    ]
    coords += [
        (0.5, 179.999),
        (0.5, -179.999),
        (90, 10),
        (89.999, -170),
        (0.6, 0),
        (0.6, 0),
    ] * 3
    points = [
        (point_id, rng.randrange(2), *coord) for point_id, coord in enumerate(coords)
    ]
    same_year_pairs = [(a, b) for a, b in combinations(points, 2) if a[1] == b[1]]
    edges = [(a[0], b[0]) for a, b in same_year_pairs if haversine_miles(a, b) <= 1]

    schema = {"id": "int", "year": "int", "latitude": "double", "longitude": "double"}
    grouped_df = with_proximity_group(
        table(spark, schema, points), ["year"], 1, witnesses
    )
    expected = brute_force_components(range(len(points)), edges)
    assert (
        group_by_label(collect_rows(grouped_df.select("id", "component"))) == expected
    )


@pytest.mark.parametrize(("hot_rows", "shuffles"), [(0, 1), (50_000, 2)])
def test_repartitions_by_key_only_when_not_skewed(spark, hot_rows, shuffles):
    df = spark.range(-hot_rows, 100_000).selectExpr(
        "greatest(id, 0) DIV 5 key", "hash(id) value"
    )
    counts_df = repartition_unless_skewed(df, "key").distinct().groupBy("key").count()
    assert final_plan(counts_df).count("Exchange") == shuffles


def skewed_counts_by_date(df):
    """Count rows per key and date, with half the keys on one date and the rest on twenty others."""
    day = F.expr("date_from_unix_date(INT(IF(key % 2 = 0, 0, key % 40)))")
    return reduce_by_date(
        df.withColumn("day", day),
        ["key"],
        "day",
        lambda dated_df, keys: dated_df.groupBy(*keys, "day").count(),
    )


@pytest.mark.parametrize(("hot_rows", "shuffles"), [(0, 1), (100_000, 2)])
def test_reduce_by_date_adds_second_shuffle_only_for_hot_key(spark, hot_rows, shuffles):
    df = spark.range(-hot_rows, 200_000).selectExpr("greatest(id, 0) DIV 4 AS key")
    counts_df = skewed_counts_by_date(df)
    assert len(re.findall(r"\bExchange", final_plan(counts_df))) == shuffles
    assert_same_rows(counts_df.select("key", "count"), df.groupBy("key").count())


def test_reduce_by_date_splits_skewed_date_without_fragmenting_small_dates(
    spark, monkeypatch
):
    monkeypatch.setattr("loopmart.operators.packing.MAX_ROWS_PER_TASK", 20_000)
    counts_df = skewed_counts_by_date(spark.range(200_000).selectExpr("id AS key"))
    task_dates_df = counts_df.groupBy(
        F.spark_partition_id().alias("task"), "day"
    ).count()
    task_sizes = [
        size for _, size in collect_rows(task_dates_df.groupBy("task").sum("count"))
    ]
    assert len(task_sizes) == 10 and max(task_sizes) < 21_000
    assert task_dates_df.count() < 21 + len(task_sizes)


def test_reduce_by_date_handles_empty_input(spark):
    assert skewed_counts_by_date(spark.range(0).selectExpr("id AS key")).isEmpty()


def test_upsert_applies_entire_latest_source_row_and_keeps_unmatched_rows(spark):
    target_df = integers(spark, "key value", [(1, 10), (2, 20)])
    source_df = integers(
        spark, "key value turn", [(2, 21, 1), (2, None, 2), (3, 30, None)]
    )
    assert_same_rows(
        upsert(target_df, source_df, ["key"], ["turn"]), [(1, 10), (2, None), (3, 30)]
    )


def test_surrogate_keys_are_unique_above_existing_max_and_independent_of_partitioning(
    spark,
):
    existing_df = integers(spark, "key", [(7,), (40,)])
    single_partition_keys, multi_partition_keys = (
        dict(
            collect_rows(
                assign_surrogate_keys(
                    spark.range(2000, numPartitions=n), existing_df, "key", ["id"]
                )
            )
        )
        for n in (1, 5)
    )
    assert single_partition_keys == multi_partition_keys
    assert (
        len(set(single_partition_keys.values())) == 2000
        and min(single_partition_keys.values()) > 40
    )


@pytest.mark.parametrize(("characters", "is_broadcast"), [(1, True), (10_000, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, configure, characters, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(10).withColumn("text", F.lit("x" * characters))
    joined_df = spark.range(100).join(
        broadcast_if_small(lookup_df, limit_bytes=10_000), "id"
    )
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
