"""Hour sets: each station's sample timestamps, encoded as daily bitmasks.

The encoding is lossless for any timestamp: those with the same date and offset past the hour share
a row, with one bit per hour. Hourly readings need up to 24 times fewer rows to shuffle or broadcast.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.clock import hour_bitmask_agg, is_sampled_on, sample_date


def build_hour_sets(df: DataFrame, station_col: str = "station_id") -> DataFrame:
    """Aggregate sample timestamps into hour bitmasks for each value of ``station_col``."""
    group_keys = F.col(station_col).alias("_station"), _zero_hour_timestamp().alias(
        "_first_hour"
    )
    return df.groupBy(*group_keys).agg(hour_bitmask_agg().alias("_hours"))


def count_hour_sets_by_date(hour_sets: DataFrame) -> dict[date, int]:
    """Eagerly count the hour sets for each date."""
    return dict(hour_sets.groupBy(sample_date("_first_hour")).count().collect())


def filter_hour_sets_by_date(hour_sets: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the hour sets for the given dates."""
    return hour_sets.filter(is_sampled_on(dates, "_first_hour"))


def exclude_hour_sets(
    df: DataFrame, hour_sets: DataFrame, station_col: str = "station_id"
) -> DataFrame:
    """Anti-join ``df`` against ``hour_sets`` on station and sample timestamp."""
    is_in_set = (
        (F.col(station_col) == F.col("_station"))
        & (_zero_hour_timestamp() == F.col("_first_hour"))
        & (F.getbit("_hours", F.hour("sample_datetime")) == 1)
    )
    return df.join(hour_sets, is_in_set, "left_anti")


def _zero_hour_timestamp() -> Column:
    return F.expr("sample_datetime - make_dt_interval(0, hour(sample_datetime))")
