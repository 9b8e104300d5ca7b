"""Temporal and spatial congestion analysis: episodes, queues, regions and hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import mean, total
from loopmart.functions.clock import MICROS_PER_HOUR, epoch_micros, sample_date
from loopmart.functions.geo import has_valid_coordinates
from loopmart.functions.measures import is_congested
from loopmart.operators.components import with_component
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.operators.proximity import with_proximity_group
from loopmart.operators.sequences import Combiners, merge_chains, with_previous
from loopmart.schemas import READING_KEY, ROAD_KEY


def sessionize_readings(readings: DataFrame, aggregations: Combiners) -> DataFrame:
    """Sessionize readings by station with a one-hour maximum gap, adding start and end times."""
    sample_time = F.col("sample_datetime")
    micros = epoch_micros()
    intervals = readings.withColumns(
        {
            "chain_start": micros,
            "chain_reach": micros + MICROS_PER_HOUR,
            "start_time": sample_time,
            "end_time": sample_time,
        }
    )
    aggregations = {"start_time": F.min, "end_time": F.max, **aggregations}
    return merge_chains(
        intervals, ["station_id"], aggregations, MICROS_PER_HOUR
    ).select("station_id", *aggregations)


def find_congestion_episodes(facts: DataFrame) -> DataFrame:
    """Find each station's continuous congestion episodes, with slowest reading and total delay."""
    congested = facts.filter(is_congested()).withColumns(
        {"hourly_rows": F.lit(1), "worst": F.struct("avg_speed_mph", "sample_datetime")}
    )
    aggregations = {"hourly_rows": F.sum, "worst": F.min, "delay_veh_hours": F.sum}
    return sessionize_readings(congested, aggregations).selectExpr(
        "station_id",
        "start_time",
        "end_time",
        "hourly_rows",
        "worst.avg_speed_mph AS min_speed_mph",
        "worst.sample_datetime AS worst_time",
        "CAST(delay_veh_hours AS DECIMAL(24,3)) AS total_delay_veh_hours",
    )


def find_active_bottlenecks(
    facts: DataFrame, links: DataFrame, min_gain_mph: int = 20
) -> DataFrame:
    """Find, per year, congested stations with a downstream speed gain of ``min_gain_mph`` or more."""
    link_keys = ["upstream_id", "downstream_station_id"]
    link_endpoints = links.filter("downstream_station_id IS NOT NULL").selectExpr(
        "station_id AS upstream_id",
        "downstream_station_id",
        "explode(array(station_id, downstream_station_id)) AS end_id",
    )
    # Join each fact to both adjacent links to pair the speeds in a single scan of the facts.
    is_upstream = F.col("station_id") == F.col("upstream_id")
    is_active = F.col("is_active")
    speed_pairs = (
        facts.filter("avg_speed_mph > 0")
        .join(
            broadcast_if_small(link_endpoints), F.col("station_id") == F.col("end_id")
        )
        .groupBy(*link_keys, "sample_datetime")
        .agg(
            F.max(F.when(is_upstream, F.col("avg_speed_mph"))).alias("own_speed"),
            F.max(F.when(~is_upstream, F.col("avg_speed_mph"))).alias("next_speed"),
            F.max(F.when(is_upstream, F.col("delay_veh_hours"))).alias("delay"),
        )
        .withColumn("gain", F.col("next_speed") - F.col("own_speed"))
        .filter("gain IS NOT NULL")
        .withColumn(
            "is_active", is_congested("own_speed") & (F.col("gain") >= min_gain_mph)
        )
    )
    return (
        speed_pairs.groupBy(
            F.col("upstream_id").alias("station_id"),
            F.year("sample_datetime").alias("year"),
            "downstream_station_id",
        )
        .agg(
            F.count("*").alias("paired_hours"),
            F.count_if(is_active).alias("active_hours"),
            F.count_distinct(F.when(is_active, sample_date())).alias("active_days"),
            mean(F.when(is_active, F.col("gain"))).alias("avg_speed_gain_mph"),
            total(F.when(is_active, F.col("delay")), "decimal(24,3)").alias(
                "delay_veh_hours"
            ),
        )
        .filter("active_hours > 0")
    )


def attribute_queue_delay(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Attribute each queue's delay to its head (most downstream) station, aggregated by year.

    A queue is a run of linked stations that are congested at the same time. Linked stations have
    consecutive positions, so a sort finds queues of any length without graph traversal.
    """
    positions = links.selectExpr(
        "station_id",
        *ROAD_KEY,
        "position_no",
        "downstream_station_id IS NOT NULL AS is_linked",
    )
    # Stations without a position share a null road key. Falling back to the station ID keeps each
    # one in a separate queue.
    congested = (
        facts.filter(is_congested())
        .select(*READING_KEY, "delay_veh_hours")
        .join(broadcast_if_small(positions), "station_id", "left")
        .withColumn("chain_start", F.coalesce("position_no", "station_id"))
        .selectExpr(
            "sample_datetime",
            *ROAD_KEY,
            "chain_start",
            "chain_start + IF(is_linked, 1, 0) AS chain_reach",
            "struct(chain_start, station_id, delay_veh_hours) AS head",
            "1L AS stations",
            "delay_veh_hours AS delay",
        )
    )
    aggregations = {"head": F.max, "stations": F.sum, "delay": F.sum}
    return (
        merge_chains(
            congested, ["sample_datetime", *ROAD_KEY], aggregations, longest_step=1
        )
        .withColumn("year", F.year("sample_datetime"))
        .groupBy(F.col("head.station_id").alias("head_station_id"), "year")
        .agg(
            F.count("*").alias("queues"),
            F.max("stations").alias("max_queue_stations"),
            total("head.delay_veh_hours", "decimal(24,3)").alias("own_delay_veh_hours"),
            total("delay", "decimal(24,3)").alias("caused_delay_veh_hours"),
        )
    )


def find_congestion_regions(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components of congested facts across consecutive hours and linked stations."""
    # Assigning node IDs in time order keeps a region's IDs close, so it usually lands in one task.
    congested = checkpoint(
        checkpoint(facts.filter(is_congested()).select(*READING_KEY, "delay_veh_hours"))
        .orderBy("sample_datetime", "station_id")
        .withColumn("node", F.monotonically_increasing_id())
    )
    return (
        with_component(congested, _build_adjacency_edges(congested, links))
        .groupBy("component", "station_id")
        .agg(
            F.min("sample_datetime").alias("start_time"),
            F.max("sample_datetime").alias("end_time"),
            F.count("*").alias("hourly_rows"),
            F.sum("delay_veh_hours").alias("delay"),
        )
        .groupBy("component")
        .agg(
            F.min("start_time").alias("start_time"),
            F.expr(
                "min_by(station_id, struct(start_time, station_id)) AS first_station_id"
            ),
            F.max("end_time").alias("end_time"),
            F.count("*").alias("stations"),
            F.sum("hourly_rows").alias("hourly_rows"),
            total("delay", "decimal(24,3)").alias("total_delay_veh_hours"),
        )
        .drop("component")
    )


def find_hotspots(
    bottlenecks: DataFrame, min_daily_delay: int = 50, radius_mi: float = 1
) -> DataFrame:
    """Cluster each year's severe bottlenecks, transitively linking those within ``radius_mi``."""
    severe_bottlenecks = (
        bottlenecks.filter(has_valid_coordinates())
        .groupBy("year", "station_id", "latitude", "longitude")
        .agg(
            total("sum_delay_veh_hours", "decimal(30,3)").alias("delay_veh_hours"),
            F.max("avg_daily_delay_veh_hours").alias("daily_delay"),
        )
        .filter(F.col("daily_delay") >= min_daily_delay)
    )
    members = checkpoint(with_proximity_group(severe_bottlenecks, ["year"], radius_mi))
    hotspots = members.groupBy("component").agg(
        F.min("station_id").alias("hotspot_id"),
        F.count("*").alias("hotspot_stations"),
        total("delay_veh_hours", "decimal(30,3)").alias("hotspot_delay_veh_hours"),
    )
    return (
        members.select("year", "station_id", "delay_veh_hours", "component")
        .join(hotspots, "component")
        .drop("component")
    )


def _build_adjacency_edges(congested: DataFrame, links: DataFrame) -> DataFrame:
    """Build edges from each congested fact to its station's next one and its downstream neighbor."""
    with_micros = congested.withColumn("micros", epoch_micros())
    temporal_edges = (
        with_previous(with_micros, ["station_id"], "micros", MICROS_PER_HOUR, ["node"])
        .filter("previous_node IS NOT NULL")
        .selectExpr("previous_node AS src", "node AS dst")
    )
    downstream = congested.selectExpr(
        "station_id AS downstream_station_id", "sample_datetime", "node AS dst"
    )
    spatial_edges = (
        congested.join(links, "station_id")
        .join(downstream, ["downstream_station_id", "sample_datetime"])
        .selectExpr("node AS src", "dst")
    )
    return temporal_edges.unionByName(spatial_edges)
