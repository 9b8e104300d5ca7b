"""Pre-shuffle statistics on raw readings, collected in a single column-pruned scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.operators.clustering import SkewStats
from loopmart.operators.materialize import (
    BROADCAST_LIMIT_BYTES,
    checkpoint,
    estimate_row_bytes,
)
from loopmart.schemas import ROAD_KEY
from loopmart.warehouse.stations import station_profiles


@dataclass(frozen=True)
class StationStats:
    """The stations' distinct roads and the skew of readings across stations."""

    roads: DataFrame
    """Freeway directions from each station's latest reading, with a broadcast hint if small."""
    stations: SkewStats


def collect_station_stats(raw: DataFrame) -> StationStats:
    """Eagerly count raw readings by station and road, without sorting them.

    A road is unambiguous if it is the only one reported at some station's latest timestamp.
    Readings are ranked only if a road depends on which duplicate survives deduplication.
    """
    candidates = checkpoint(_get_latest_station_roads(raw))
    roads = candidates.select(*ROAD_KEY)
    stats = candidates.agg(
        F.max("busiest_station").alias("largest"),
        F.sum("readings").cast("bigint").alias("total"),
        F.sum(estimate_row_bytes(roads)).alias("size_bytes"),
        F.bool_or("is_disputed").alias("is_disputed"),
    ).first()
    if stats.is_disputed:
        roads = checkpoint(station_profiles(raw).select(*ROAD_KEY).distinct())
    roads = roads.dropna()
    can_broadcast = (stats.size_bytes or 0) <= BROADCAST_LIMIT_BYTES
    return StationStats(
        F.broadcast(roads) if can_broadcast else roads,
        SkewStats(stats.largest, stats.total),
    )


def _get_latest_station_roads(raw: DataFrame) -> DataFrame:
    """Return every road reported at a station's latest timestamp, with its stations' row counts."""
    station_window = Window.partitionBy("station_id")
    has_road_key = F.expr("freeway IS NOT NULL AND direction_of_travel IS NOT NULL")
    return (
        raw.groupBy("station_id", *ROAD_KEY)
        .agg(
            F.max("sample_datetime").alias("last_sample"), F.count("*").alias("on_road")
        )
        .select(
            "*",
            F.max("last_sample").over(station_window).alias("newest"),
            F.sum("on_road").over(station_window).alias("readings"),
        )
        .filter("last_sample = newest")
        .withColumn("rivals", F.count("*").over(station_window))
        .groupBy(*ROAD_KEY)
        .agg(
            F.max("readings").alias("busiest_station"),
            F.expr("sum(readings / rivals) AS readings"),
            (has_road_key & (F.min("rivals") > 1)).alias("is_disputed"),
        )
    )
