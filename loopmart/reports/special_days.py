"""Reports on holidays, outlier days and seasonality.

Each window partition holds at most one row per calendar day for a freeway direction and district.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, mean, safe_divide
from loopmart.functions.calendar import date_attributes, hour_attributes, in_calendar
from loopmart.functions.labels import time_class
from loopmart.operators.ranking import with_quantile

_CORRIDOR_KEY = ("freeway_label", "district_name", "region")


def weekday_baseline(holiday_vs_normal: DataFrame, weeks: int = 4) -> DataFrame:
    """Compare each holiday's delay with same-weekday non-holidays within +/- ``weeks`` weeks."""
    baseline_window = (
        Window.partitionBy(*_CORRIDOR_KEY, "day_name")
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    non_holiday_delay = F.when(
        F.col("day_class") == "NON_HOLIDAY", F.col("total_delay_veh_hours")
    )
    return (
        holiday_vs_normal.withColumns(
            {
                "baseline_days": F.count(non_holiday_delay).over(baseline_window),
                "baseline_total": F.sum(non_holiday_delay).over(baseline_window),
            }
        )
        .filter("day_class = 'HOLIDAY'")
        .select(
            "full_date",
            *_CORRIDOR_KEY,
            "holiday_name",
            "is_travel_heavy",
            "total_delay_veh_hours",
            "baseline_days",
            safe_divide("baseline_total", "baseline_days").alias(
                "baseline_delay_veh_hours"
            ),
        )
        .withColumn(
            "delay_ratio",
            safe_divide("total_delay_veh_hours", "baseline_delay_veh_hours"),
        )
    )


def delay_outlier_days(holiday_vs_normal: DataFrame) -> DataFrame:
    """Return days with a non-null delay, flagging those above their corridor's 95th percentile."""
    days = (
        holiday_vs_normal.filter("total_delay_veh_hours IS NOT NULL")
        .filter(in_calendar("full_date"))
        .select(
            "full_date",
            *_CORRIDOR_KEY,
            "day_class",
            "holiday_name",
            "total_delay_veh_hours",
        )
        .withColumn("group_days", F.count("*").over(Window.partitionBy(*_CORRIDOR_KEY)))
    )
    with_p95 = with_quantile(
        days, _CORRIDOR_KEY, "total_delay_veh_hours", 95, "p95_delay_veh_hours"
    )
    return with_p95.withColumn(
        "is_outlier", F.expr("total_delay_veh_hours > p95_delay_veh_hours")
    )


def seasonal_day_vs_night(
    facts: DataFrame, districts: DataFrame, sun_times: DataFrame
) -> DataFrame:
    """Aggregate monthly daylight and night traffic using actual sunrise and sunset times.

    An hour is daylight if its midpoint falls between sunrise and sunset. Days without sun times
    fall back to the fixed daylight hours. ``reclassified_rows`` counts where the two disagree.
    """
    sun_lookup = sun_times.withColumnsRenamed(
        {"district": "district_sk", "month_no": "month", "day_no": "day_of_month"}
    )
    midpoint = 60 * F.col("hour_sk") + 30
    is_daylight = (midpoint >= F.col("sunrise_minute")) & (
        midpoint < F.col("sunset_minute")
    )
    return (
        facts.filter(in_calendar("sample_datetime"))
        .join(districts, "district_sk", "left_semi")
        .withColumns(
            date_attributes("year", "month", "day_of_month")
            | hour_attributes("is_daylight_approx")
        )
        .join(sun_lookup, ["district_sk", "month", "day_of_month"], "left")
        .withColumn("is_daylight", F.coalesce(is_daylight, "is_daylight_approx"))
        .groupBy(
            "district_sk",
            "year",
            "month",
            time_class("is_daylight").alias("time_class"),
        )
        .agg(
            F.count("*").alias("hourly_rows"),
            F.expr("count_if(is_daylight <> is_daylight_approx) AS reclassified_rows"),
            mean("avg_speed_mph").alias("avg_speed_mph"),
            hourly_total("delay_veh_hours", "decimal(24,3)").alias(
                "total_delay_veh_hours"
            ),
        )
    )
