"""Road network topology derived from the station inventory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import total
from loopmart.functions.clock import sample_date
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.operators.ranking import with_next, with_position
from loopmart.schemas import ROAD_KEY
from loopmart.warehouse.staging import latest_readings

STRETCH_MI = 20


def build_downstream_links(inventory: DataFrame, max_gap_mi: float = 2) -> DataFrame:
    """Number mainline stations in travel order and link each to the next within ``max_gap_mi``.

    Postmiles increase to the north and east, so southbound and westbound roads sort descending.
    """
    mainline = inventory.filter(
        """station_type = 'ML' AND freeway IS NOT NULL AND abs_pm IS NOT NULL
           AND direction_of_travel IN ('N', 'S', 'E', 'W')"""
    ).select("station_id", *ROAD_KEY, "abs_pm")
    is_ascending = F.col("direction_of_travel").isin("N", "E")
    # These keys are null on southbound and westbound roads, so the descending keys set the order.
    ascending_keys = [
        F.when(is_ascending, F.col(name)) for name in ("abs_pm", "station_id")
    ]
    travel_order = [*ascending_keys, F.desc("abs_pm"), F.desc("station_id")]
    ranked = with_position(mainline, list(ROAD_KEY), travel_order, "position_no")
    gap = F.abs(F.col("next_abs_pm") - F.col("abs_pm"))
    return with_next(
        ranked, list(ROAD_KEY), "position_no", ["station_id", "abs_pm"]
    ).select(
        *mainline.columns,
        "position_no",
        gap.alias("gap_mi"),
        F.when(gap <= max_gap_mi, F.col("next_station_id")).alias(
            "downstream_station_id"
        ),
    )


def match_ramps_to_mainline(
    inventory: DataFrame, max_distance_mi: float = 1
) -> DataFrame:
    """Match each ramp to the nearest mainline station on its road, breaking ties by lowest ID.

    Stations are aggregated to one row per postmile, and each postmile is compared only with the
    nearest mainline station on either side. Roads are split into buckets that overlap by
    ``max_distance_mi``, so the bucket length bounds the size of every window partition.
    """
    located_stations = checkpoint(
        inventory.select("station_id", "station_type", *ROAD_KEY, "abs_pm")
        .dropna()
        .filter("station_type IN ('ML', 'OR', 'FR')")
    )
    mainline_id = F.when(F.col("station_type") == "ML", F.col("station_id"))
    postmiles = located_stations.groupBy(*ROAD_KEY, "abs_pm").agg(
        F.min(mainline_id).alias("id")
    )
    postmile = F.col("abs_pm")

    def get_bucket(offset: float) -> Column:
        return F.floor((postmile + offset) / STRETCH_MI).cast("int")

    def find_nearest_mainline(order: Column) -> Column:
        """Return the distance and ID of the last mainline station up to this row, if in range."""
        running_window = Window.partitionBy(*ROAD_KEY, "stretch").orderBy(order)
        mainline_postmile = F.when(F.isnotnull("id"), postmile)
        distance = F.abs(
            F.last(mainline_postmile, ignorenulls=True).over(running_window) - postmile
        )
        station_id = F.last("id", ignorenulls=True).over(running_window)
        return F.when(
            distance <= max_distance_mi, F.struct(distance, station_id.alias("id"))
        )

    buckets = F.sequence(get_bucket(-max_distance_mi), get_bucket(max_distance_mi))
    nearest = (
        postmiles.withColumn("stretch", F.explode(buckets))
        .withColumn(
            "closest",
            F.least(
                find_nearest_mainline(postmile.asc()),
                find_nearest_mainline(postmile.desc()),
            ),
        )
        .filter(F.col("stretch") == get_bucket(0))
        .select(*ROAD_KEY, "abs_pm", F.col("closest.id").alias("mainline_station_id"))
    )
    return (
        located_stations.filter("station_type <> 'ML'")
        .join(nearest.filter("mainline_station_id IS NOT NULL"), [*ROAD_KEY, "abs_pm"])
        .select("station_id", "station_type", "mainline_station_id")
    )


def aggregate_ramp_flow_by_mainline(
    raw: DataFrame, ramp_mapping: DataFrame
) -> DataFrame:
    """Aggregate daily on-ramp and off-ramp flow for each mainline station."""
    ramps = broadcast_if_small(ramp_mapping)
    # Join first so that only ramp readings need to be deduplicated.
    readings = latest_readings(raw.join(ramps, "station_id"))

    def sum_ramp_flow(ramp_type: str) -> Column:
        flow = F.when(F.col("station_type") == ramp_type, F.col("total_flow_veh"))
        return total(F.zeroifnull(flow), "decimal(22,2)")

    return readings.groupBy(
        "mainline_station_id", sample_date().alias("sample_date")
    ).agg(
        F.count_distinct("station_id").alias("ramps"),
        sum_ramp_flow("OR").alias("on_flow_veh"),
        sum_ramp_flow("FR").alias("off_flow_veh"),
    )
