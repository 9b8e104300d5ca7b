"""One alert per sustained congestion episode, updated as late readings arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date
from loopmart.functions.measures import is_congested
from loopmart.schemas import READING_KEY, SAMPLE_DATE
from loopmart.streaming.drain import (
    StreamJob,
    range_contains_any_date,
    collect_sample_dates,
    shift_dates,
)
from loopmart.traffic.congestion import sessionize_readings

MIN_SLOW_READINGS = 2

_SLOW_READINGS_SCHEMA = READING_KEY | {"min_speed_mph": "decimal(6,2)"} | SAMPLE_DATE
_ALERTS_SCHEMA = {
    "station_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "slow_times": "bigint",
    "min_speed_mph": "decimal(6,2)",
}


class AlertStream(StreamJob):
    """Sessionizes each mainline station's slow readings into episodes, with a one-hour maximum gap.

    An episode is stored in every date partition it spans. A micro-batch can therefore find the
    episodes to extend or merge in its own and adjacent dates, however long ago they started.
    """

    columns = (*READING_KEY, "lane_type", "avg_speed_mph")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._slow_times = self._table(
            "slow_times", _SLOW_READINGS_SCHEMA, ["station_id"]
        )
        self._spells = self._table("spells", _ALERTS_SCHEMA, ["station_id"])

    def apply(self, raw_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert a micro-batch's slow readings and rebuild the episodes they may affect."""
        incoming_df = (
            raw_df.filter(is_congested() & F.expr("lane_type = 'ML'"))
            .withColumns(
                {"min_speed_mph": F.col("avg_speed_mph"), "sample_date": sample_date()}
            )
            .select(*_SLOW_READINGS_SCHEMA)
        )
        dates = collect_sample_dates(incoming_df)
        if not dates:
            return
        self._slow_times.replace_partitions(
            self._slow_times.read_partitions(dates)
            .unionByName(incoming_df)
            .groupBy(*READING_KEY, "sample_date")
            .agg(F.min("min_speed_mph").alias("min_speed_mph"))
        )
        self._rebuild_spells_on(shift_dates(dates, -1, 0, 1))

    def read(self) -> DataFrame:
        """Return the alerts, including those whose episode may still be ongoing."""
        episodes_df = self._spells.read().filter(
            F.col("sample_date") == sample_date("start_time")
        )
        return episodes_df.filter(F.col("slow_times") >= MIN_SLOW_READINGS).select(
            *_ALERTS_SCHEMA
        )

    def _rebuild_spells_on(self, dates: set[date]) -> None:
        """Rebuild in full every episode that overlaps any of the given dates."""
        affected_dates = dates | collect_sample_dates(
            _explode_by_date(self._spells.read_partitions(dates))
        )
        is_affected = range_contains_any_date(
            sample_date("start_time"), sample_date("end_time"), dates
        )
        rebuilt_df = sessionize_readings(
            self._slow_times.read_partitions(affected_dates).withColumn(
                "slow_times", F.lit(1)
            ),
            {"slow_times": F.sum, "min_speed_mph": F.min},
        )
        unaffected_df = self._spells.read_partitions(affected_dates).filter(
            ~is_affected
        )
        self._spells.replace_partitions(
            unaffected_df.unionByName(_explode_by_date(rebuilt_df.filter(is_affected)))
        )


def _explode_by_date(episodes_df: DataFrame) -> DataFrame:
    date_range = F.sequence(sample_date("start_time"), sample_date("end_time"))
    return episodes_df.withColumn("sample_date", F.explode(date_range))
