"""Flow conservation checks between adjacent stations.

An unbalanced link indicates a miscounting detector or a ramp missing from the inventory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import alias_columns, total
from loopmart.functions.clock import sample_date
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.operators.sequences import join_as_of
from loopmart.schemas import ROAD_KEY
from loopmart.traffic.network import STRETCH_MI, build_downstream_links

_ROLES = ("upstream", "on", "off", "downstream")


def compute_flow_balance(
    readings: DataFrame, inventory: DataFrame, tolerance_pct: int = 10
) -> DataFrame:
    """Compute the daily inflow, outflow and imbalance of each link.

    Expects deduplicated readings and one inventory row per station. Only timestamps at which both
    endpoints and every ramp between them report a flow are compared. If an endpoint reported on a
    day with no such timestamp, ``imbalance_veh`` and ``is_balanced`` are null for that day.
    """
    link_keys = ["link_id", "downstream_station_id", "ramps"]
    role = F.col("role")
    all_reporting = F.col("reporting") == F.col("ramps") + 2
    hourly_aggs = {
        name: F.sum(F.when(role == name, F.col("total_flow_veh"))) for name in _ROLES
    }
    daily_aggs = {
        f"{name}_flow_veh": total(
            F.zeroifnull(F.when(all_reporting, F.col(name))), "decimal(22,2)"
        )
        for name in _ROLES
    }
    inflow = F.col("upstream_flow_veh") + F.col("on_flow_veh")
    outflow = F.col("downstream_flow_veh") + F.col("off_flow_veh")
    imbalance = F.when(F.col("shared_hours") > 0, outflow - inflow).cast(
        "decimal(24,2)"
    )
    return (
        readings.filter("total_flow_veh >= 0")
        .join(broadcast_if_small(get_link_members(inventory)), "station_id")
        .groupBy(*link_keys, "sample_datetime")
        .agg(F.count("*").alias("reporting"), *alias_columns(hourly_aggs))
        .filter("upstream IS NOT NULL OR downstream IS NOT NULL")
        .groupBy(*link_keys, sample_date().alias("sample_date"))
        .agg(
            F.count_if(all_reporting).alias("shared_hours"), *alias_columns(daily_aggs)
        )
        .select(
            F.col("link_id").alias("station_id"),
            "sample_date",
            "downstream_station_id",
            "ramps",
            "shared_hours",
            *daily_aggs,
            imbalance.alias("imbalance_veh"),
            (F.abs(imbalance) * 100 <= inflow * tolerance_pct).alias("is_balanced"),
        )
    )


def get_link_members(inventory: DataFrame) -> DataFrame:
    """Return the two endpoints and the ramps of each link, keyed by its upstream station ID.

    A station belongs to at most two links.
    """
    links = checkpoint(
        build_downstream_links(inventory)
        .filter("downstream_station_id IS NOT NULL")
        .withColumnRenamed("station_id", "link_id")
    )
    ramps = _match_ramps_to_links(links, inventory)
    endpoints = links.selectExpr(
        "link_id",
        "stack(2, link_id, 'upstream', downstream_station_id, 'downstream') AS (station_id, role)",
    )
    return (
        links.select("link_id", "downstream_station_id")
        .join(
            ramps.groupBy("link_id").agg(F.count("*").alias("ramps")), "link_id", "left"
        )
        .fillna(0, ["ramps"])
        .join(endpoints.unionByName(ramps), "link_id")
    )


def _match_ramps_to_links(links: DataFrame, inventory: DataFrame) -> DataFrame:
    """Match each ramp to the link that contains it (start exclusive, end inclusive).

    Links do not overlap, so the only candidate is the first link ending at or after the ramp's
    postmile. The as-of join runs on the distinct postmiles in each ``STRETCH_MI`` bucket of a road,
    so the bucket length bounds the partition size.
    """

    def get_bucket(col_name: str) -> Column:
        return F.floor(F.col(col_name) / STRETCH_MI).cast("int")

    # Measure against the direction of travel so that a link's end sorts before its ramps.
    postmile = F.col("abs_pm")
    reverse_postmile = F.when(
        F.col("direction_of_travel").isin("N", "E"), -postmile
    ).otherwise(postmile)
    ramps = (
        inventory.filter("station_type IN ('OR', 'FR')")
        .select("station_id", "station_type", *ROAD_KEY, reverse_postmile.alias("back"))
        .dropna()
    )
    link_ranges = (
        links.filter("gap_mi > 0")
        .select(
            "link_id",
            *ROAD_KEY,
            reverse_postmile.alias("start"),
            (reverse_postmile - F.col("gap_mi")).alias("end"),
        )
        .withColumn(
            "stretch", F.explode(F.sequence(get_bucket("end"), get_bucket("start")))
        )
    )
    ramp_postmiles = ramps.select(
        *ROAD_KEY, "back", get_bucket("back").alias("stretch")
    ).distinct()
    return (
        join_as_of(ramp_postmiles, link_ranges, [*ROAD_KEY, "stretch"], "back", "end")
        .filter("back < start")
        .join(ramps, [*ROAD_KEY, "back"])
        .selectExpr(
            "link_id", "station_id", "IF(station_type = 'OR', 'on', 'off') AS role"
        )
    )
