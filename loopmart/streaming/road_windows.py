"""Sliding three-hour windows over each freeway direction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date
from loopmart.functions.measures import is_congested
from loopmart.operators.clustering import repartition_unless_skewed
from loopmart.operators.packing import merge_by_date
from loopmart.schemas import READING_KEY, ROAD_KEY, SAMPLE_DATE
from loopmart.streaming.drain import (
    StreamJob,
    range_contains_any_date,
    collect_sample_dates,
    shift_dates,
)

_STATION_HOUR_KEY = (
    ROAD_KEY | {"station_id": "bigint", "hour": "timestamp_ntz"} | SAMPLE_DATE
)
_MIN_SPEED_FIELD = {"min_speed_mph": "decimal(6,2)"}
_WINDOWS_SCHEMA = {
    **ROAD_KEY,
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "stations": "bigint",
    "congested_stations": "bigint",
    **_MIN_SPEED_FIELD,
}


class RoadWindowStream(StreamJob):
    """Computes exact counts of reporting and congested stations per window, in any arrival order.

    The state is each station's minimum speed per hour, so duplicate readings have no effect.
    """

    columns = (*READING_KEY, *ROAD_KEY, "avg_speed_mph")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self._table(
            "station_hours", _STATION_HOUR_KEY | _MIN_SPEED_FIELD, ["station_id"]
        )
        self._windows = self._table("windows", _WINDOWS_SCHEMA, list(ROAD_KEY))

    def apply(self, raw_df: DataFrame, micro_batch_id: int) -> None:
        """Merge a micro-batch into the hourly state and recompute the windows overlapping its dates."""
        incoming_df = (
            raw_df.filter("avg_speed_mph > 0")
            .dropna(subset=list(ROAD_KEY))
            .withColumn("hour", F.window("sample_datetime", "1 hour")["start"])
            .withColumn("sample_date", sample_date())
            .selectExpr(*_STATION_HOUR_KEY, "avg_speed_mph AS min_speed_mph")
        )
        dates = collect_sample_dates(incoming_df)
        min_speed = F.min("min_speed_mph").alias("min_speed_mph")
        merged_df = merge_by_date(
            self._hours,
            incoming_df,
            list(_STATION_HOUR_KEY),
            lambda df, keys: df.groupBy(*keys).agg(min_speed),
        )
        self._hours.replace_partitions(merged_df, arranged=True)
        # Windows are partitioned by start date and may extend into the next day.
        station_hours_df = self._hours.read_partitions(shift_dates(dates, -1, 0, 1))
        windows_df = _windows(repartition_unless_skewed(station_hours_df, "station_id"))
        start = F.col("sample_date")
        self._windows.replace_partitions(
            windows_df.filter(range_contains_any_date(start, start + 1, dates))
        )

    def read(self) -> DataFrame:
        """Return one row per freeway direction and non-empty window."""
        return self._windows.read().select(*_WINDOWS_SCHEMA)


def _windows(station_hours_df: DataFrame) -> DataFrame:
    return (
        station_hours_df.groupBy(
            *ROAD_KEY, "station_id", F.window("hour", "3 hours", "1 hour")
        )
        .agg(F.min("min_speed_mph").alias("speed"))
        .groupBy(
            *ROAD_KEY,
            F.expr("window.start AS window_start"),
            F.expr("window.end AS window_end")
        )
        .agg(
            F.count("*").alias("stations"),
            F.count_if(is_congested("speed")).alias("congested_stations"),
            F.min("speed").alias("min_speed_mph"),
        )
        .withColumn("sample_date", sample_date("window_start"))
    )
