"""Predict the probability that a mainline station is congested at a future hour."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import timestamp_ntz_literal
from loopmart.functions.measures import is_congested, is_mainline_with_speed
from loopmart.models.weekly_pattern import WeeklyPattern
from loopmart.schemas import READING_KEY

_DEFAULT_RISK = 0.0


def label_congestion(readings: DataFrame) -> DataFrame:
    """Return an ``is_congested`` label for each mainline reading that has a speed."""
    return readings.filter(is_mainline_with_speed()).select(
        *READING_KEY, is_congested().alias("is_congested")
    )


def train(labeled_readings: DataFrame, cutoff: date, path: str) -> WeeklyPattern:
    """Fit and save hourly congestion rates per station, using readings before ``cutoff``."""
    label = F.col("is_congested")
    return WeeklyPattern.fit(labeled_readings, label, cutoff, path, _DEFAULT_RISK)


def with_risk(station_times: DataFrame, model: WeeklyPattern) -> DataFrame:
    """Add ``risk`` for each station and time. No measurement is needed, so it works days ahead."""
    return model.with_usual(station_times, "risk")


def forecast_day_risk(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Forecast the hourly congestion risk on ``day`` for every station in the saved model."""
    model = WeeklyPattern.load(spark, path, _DEFAULT_RISK)
    hours = F.array(
        *[
            timestamp_ntz_literal(datetime.combine(day, time(hour)))
            for hour in range(24)
        ]
    )
    stations = model.cells.select("station_id").distinct()
    return with_risk(stations.withColumn("sample_datetime", F.explode(hours)), model)
