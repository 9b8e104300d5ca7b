"""Corridor travel times. A corridor is one direction of a freeway within one district."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import safe_divide, total
from loopmart.functions.calendar import hour_attributes, is_weekend
from loopmart.functions.clock import sample_date
from loopmart.functions.measures import (
    STANDARD_DELAY,
    DelayModel,
    is_mainline_with_speed,
)
from loopmart.operators.ranking import with_quantile
from loopmart.schemas import ROAD_KEY

CORRIDOR_KEY = [*ROAD_KEY, "district"]
CARPOOL_LANE_TYPES = ("HV", "HOV")

_CORRIDOR_PERIOD_KEY = [*CORRIDOR_KEY, "year", "peak_period"]


def compute_travel_times(
    readings: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Compute travel time in minutes over each corridor's measured miles, per timestamp.

    ``travel_time_index`` is the ratio of that time to the free-flow travel time.
    """
    free_flow_minutes = safe_divide(60 * F.col("miles"), model.free_flow_speed())
    return (
        _get_segment_readings(readings.filter(is_mainline_with_speed()), model)
        .groupBy(*CORRIDOR_KEY, "sample_datetime")
        .agg(
            F.count("*").alias("stations"),
            total("length", "decimal(18,3)").alias("miles"),
            (60 * F.sum("travel_hours")).alias("travel_minutes"),
        )
        .withColumn(
            "travel_time_index", safe_divide("travel_minutes", free_flow_minutes)
        )
    )


def compute_travel_time_reliability(
    travel_times: DataFrame, holidays: DataFrame, min_hours: int = 10
) -> DataFrame:
    """Compute workday travel time index statistics per corridor, year and peak period.

    The planning index is the 95th percentile, which is exceeded about one workday per month.
    """
    weekdays = travel_times.filter(~is_weekend())
    workday_times = _with_period(
        weekdays.join(holidays, sample_date() == F.col("holiday_date"), "left_anti")
    )
    # Group size is bounded by the number of hours in one peak period over one year.
    for col_name, percentile in (("median_index", 50), ("planning_index", 95)):
        workday_times = with_quantile(
            workday_times,
            _CORRIDOR_PERIOD_KEY,
            "travel_time_index",
            percentile,
            col_name,
        )
    return (
        workday_times.groupBy(*_CORRIDOR_PERIOD_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg("travel_time_index").alias("mean_index"),
            F.max("median_index").alias("median_index"),
            F.max("planning_index").alias("planning_index"),
        )
        .filter(F.col("hours") >= min_hours)
        .withColumn("buffer_ratio", safe_divide("planning_index", "mean_index"))
    )


def compute_carpool_time_savings(
    readings: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Compute the minutes per mile saved by carpool lanes, per corridor, year and peak period.

    Only timestamps with readings for both lane types are compared, and all are weighted equally.
    """
    is_carpool = F.col("lane_type").isin(*CARPOOL_LANE_TYPES)

    def minutes_per_mile(lane_filter: Column) -> Column:
        hours, miles = (
            F.sum(F.when(lane_filter, F.col(name)))
            for name in ("travel_hours", "length")
        )
        return safe_divide(60 * hours, miles)

    travel_rates = (
        _get_segment_readings(readings, model)
        .groupBy(*CORRIDOR_KEY, "sample_datetime")
        .agg(
            minutes_per_mile(F.col("lane_type") == "ML").alias("mainline"),
            minutes_per_mile(is_carpool).alias("carpool"),
        )
        .dropna(subset=["mainline", "carpool"])
    )
    return (
        _with_period(travel_rates)
        .groupBy(*_CORRIDOR_PERIOD_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg("mainline").alias("mainline_min_per_mile"),
            F.avg("carpool").alias("carpool_min_per_mile"),
            F.avg(F.col("mainline") - F.col("carpool")).alias("saved_min_per_mile"),
        )
    )


def _get_segment_readings(readings: DataFrame, model: DelayModel) -> DataFrame:
    """Filter to valid corridor segment readings and add ``length`` and ``travel_hours``."""
    return (
        readings.dropna(subset=CORRIDOR_KEY)
        .withColumn("length", model.length())
        .filter("length > 0 AND avg_speed_mph > 0")
        .withColumn("travel_hours", safe_divide("length", "avg_speed_mph"))
    )


def _with_period(df: DataFrame) -> DataFrame:
    period_cols = hour_attributes("peak_period", hour="hour(sample_datetime)")
    return df.withColumns({"year": F.year("sample_datetime"), **period_cols})
