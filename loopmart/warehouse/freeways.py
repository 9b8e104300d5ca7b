"""The insert-only freeway dimension, with one row per freeway number and direction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.clock import timestamp_ntz_literal
from loopmart.functions.labels import freeway_label
from loopmart.operators.latest import first_per_key
from loopmart.operators.merge import assign_surrogate_keys
from loopmart.schemas import ROAD_KEY

FREEWAY_KEY = ["freeway_number", "direction_of_travel"]


def get_active_roads(stations: DataFrame) -> DataFrame:
    """Return the freeway directions of current stations, each with its lowest district number."""
    return (
        stations.filter("is_current")
        .dropna(subset=list(ROAD_KEY))
        .groupBy(F.col("freeway").alias("freeway_number"), "direction_of_travel")
        .agg(F.min("district").alias("district"))
    )


def merge_freeways(
    freeways: DataFrame, stations: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return the dimension with any missing active roads inserted."""
    new_roads = (
        get_active_roads(stations)
        .join(freeways, FREEWAY_KEY, "left_anti")
        .withColumns(
            {
                "freeway_label": freeway_label("freeway_number"),
                "created_at": timestamp_ntz_literal(run_ts),
            }
        )
    )
    return freeways.unionByName(
        assign_surrogate_keys(new_roads, freeways, "freeway_sk", FREEWAY_KEY)
    )


def restore_freeways(
    freeways: DataFrame, stations: DataFrame, versions: DataFrame
) -> DataFrame:
    """Rebuild the dimension as if the loads had produced ``versions`` instead of ``stations``.

    Retained roads keep their surrogate key and label. Roads that no station ever referenced were
    added manually and are also retained.
    """

    def prepare_join_key(df: DataFrame) -> DataFrame:
        return df.dropna(subset=list(ROAD_KEY)).withColumnRenamed(
            "freeway", "freeway_number"
        )

    first_use_order = ["opened_batch_id", F.asc_nulls_last("district")]
    target_roads = first_per_key(
        prepare_join_key(versions), FREEWAY_KEY, first_use_order
    ).selectExpr(*FREEWAY_KEY, "district", "effective_from AS created_at")
    retained_roads = target_roads.join(
        freeways.drop("district", "created_at"), FREEWAY_KEY
    )
    new_roads = target_roads.join(freeways, FREEWAY_KEY, "left_anti").withColumn(
        "freeway_label", freeway_label("freeway_number")
    )
    referenced_roads = (
        prepare_join_key(stations)
        .select(*FREEWAY_KEY)
        .union(target_roads.select(*FREEWAY_KEY))
    )
    return (
        freeways.join(referenced_roads.distinct(), FREEWAY_KEY, "left_anti")
        .unionByName(retained_roads)
        .unionByName(
            assign_surrogate_keys(new_roads, freeways, "freeway_sk", FREEWAY_KEY)
        )
    )
