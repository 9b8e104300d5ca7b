"""Split traffic delay into recurring and non-recurring (excess) components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, safe_divide, total
from loopmart.functions.calendar import UNKNOWN_DATE_KEY, date_attributes
from loopmart.operators.ranking import with_quantile
from loopmart.schemas import FACT_DIMENSION_KEYS, ROAD_KEY

_DELAY_TYPE = "decimal(24,3)"


def split_recurring_delay(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return recurring delay, excess delay and the date of highest excess per corridor and year.

    Delay counts as recurring up to the median for its station, year, hour and day type (working or
    non-working). Recurring delay calls for more capacity, excess for faster incident clearance.
    To limit skew, equal delays are pre-aggregated and each station is sorted in 48 groups per year.
    """
    delay = F.col("delay_veh_hours")
    frequency = F.col("times")
    excess = F.col("excess")
    corridor_year_keys = [*ROAD_KEY, "district_sk", "year"]
    # Safe to broadcast: at most one row per calendar day.
    holiday_dates = holidays.selectExpr(
        "holiday_date AS full_date", "true AS is_holiday"
    ).distinct()
    delay_counts = (
        facts.filter(delay.isNotNull() & (F.col("posted_date_sk") != UNKNOWN_DATE_KEY))
        .groupBy("station_id", *FACT_DIMENSION_KEYS, "hour_sk", delay)
        .agg(F.count("*").alias("times"))
        .withColumns(date_attributes("full_date", "year", "is_weekend"))
        .join(F.broadcast(holiday_dates), "full_date", "left")
        .withColumn("is_free", F.col("is_weekend") | F.isnotnull("is_holiday"))
    )
    median_keys = ["station_id", "year", "hour_sk", "is_free"]
    # Pick the date with the highest excess, breaking ties by earliest date.
    worst_date_order = F.when(excess > 0, F.struct(excess, -F.col("posted_date_sk")))
    return (
        with_quantile(
            delay_counts, median_keys, "delay_veh_hours", 50, "usual", "times"
        )
        .withColumn("recurring", F.least(delay, F.col("usual")))
        .groupBy(*corridor_year_keys, "posted_date_sk", "full_date")
        .agg(
            F.sum(frequency).alias("times"),
            hourly_total("delay_veh_hours", _DELAY_TYPE, "times").alias("delay"),
            hourly_total("recurring", _DELAY_TYPE, "times").alias("recurring"),
        )
        .withColumn("excess", F.col("delay") - F.col("recurring"))
        .groupBy(*corridor_year_keys)
        .agg(
            F.sum(frequency).alias("hourly_rows"),
            total("delay", _DELAY_TYPE).alias("total_delay_veh_hours"),
            total("recurring", _DELAY_TYPE).alias("recurring_delay_veh_hours"),
            total(excess, _DELAY_TYPE).alias("excess_delay_veh_hours"),
            safe_divide(F.sum(excess), F.sum("delay")).alias("excess_share"),
            F.max_by("full_date", worst_date_order).alias("worst_date"),
        )
    )
