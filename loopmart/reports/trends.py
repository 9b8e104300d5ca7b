"""Reports on daily and yearly delay trends and on the distribution of delay."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, safe_divide, total
from loopmart.functions.calendar import UNKNOWN_DATE_KEY, date_attributes
from loopmart.functions.fixed_point import divide_truncate
from loopmart.operators.materialize import checkpoint
from loopmart.operators.ranking import with_running_totals
from loopmart.schemas import ROAD_KEY

BASELINE_YEAR = 2019


def yearly_delay(facts: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Return yearly delay and its percentage of the baseline year, not adjusted for coverage."""
    yearly_totals = checkpoint(
        facts.withColumns(date_attributes("year"))
        .groupBy("year")
        .agg(
            F.count("*").alias("hourly_rows"),
            hourly_total("delay_veh_hours", "decimal(24,3)").alias(
                "total_delay_veh_hours"
            ),
        )
    )
    delay = F.col("total_delay_veh_hours")
    baseline = (
        yearly_totals.filter(F.col("year") == baseline_year).select(delay).scalar()
    )
    return yearly_totals.withColumn(
        "pct_of_baseline", safe_divide(100 * delay, baseline)
    )


def station_recovery(daily: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Compare each station's delay per day with its baseline year and rank it by yearly delay."""
    station_years = checkpoint(
        _filter_days_with_delay(daily)
        .withColumns(date_attributes("year"))
        .groupBy("station_id", "year")
        .agg(
            F.count_distinct("posted_date_sk").alias("days_observed"),
            total("total_delay_veh_hours", "decimal(26,3)").alias(
                "total_delay_veh_hours"
            ),
        )
        .withColumn(
            "delay_per_day", safe_divide("total_delay_veh_hours", "days_observed")
        )
    )
    rank_keys = ["year", "total_delay_veh_hours"]
    tie_counts = station_years.groupBy(*rank_keys).agg(F.count("*").alias("stations"))
    ranks = with_running_totals(
        tie_counts, ["year"], [F.desc("total_delay_veh_hours")], ["stations"]
    )

    station_window = Window.partitionBy("station_id")
    baseline = F.max(
        F.when(F.col("year") == baseline_year, F.col("delay_per_day"))
    ).over(station_window)
    prior_year_rank = F.max("delay_rank").over(
        station_window.orderBy("year").rangeBetween(-1, -1)
    )
    return (
        station_years.join(
            ranks.selectExpr(*rank_keys, "stations_before + 1 AS delay_rank"), rank_keys
        )
        .withColumns({"baseline": baseline, "rank_a_year_ago": prior_year_rank})
        .select(
            *station_years.columns,
            safe_divide(100 * F.col("delay_per_day"), "baseline").alias(
                "pct_of_baseline"
            ),
            "delay_rank",
            F.expr("rank_a_year_ago - delay_rank AS places_climbed"),
        )
    )


def rolling_delay_trend(daily: DataFrame) -> DataFrame:
    """Return daily delay per freeway direction with its 7-day rolling mean and year-to-date total.

    Days without data are excluded from the mean instead of counting as zero.
    """
    date_window = Window.partitionBy(*ROAD_KEY).orderBy(F.unix_date("full_date"))
    week_window = date_window.rangeBetween(-6, 0)
    ytd_window = Window.partitionBy(*ROAD_KEY, F.year("full_date")).orderBy("full_date")
    delay_sum = F.sum("day_delay")
    return (
        _filter_days_with_delay(daily)
        .withColumns(date_attributes("full_date"))
        .groupBy(*ROAD_KEY, "full_date")
        .agg(total("total_delay_veh_hours", "decimal(26,3)").alias("day_delay"))
        .withColumns(
            {
                "week_days": F.count("*").over(week_window),
                "week_mean_delay": delay_sum.over(week_window).cast("double")
                / F.count("*").over(week_window),
                "week_ago_delay": F.max("day_delay").over(
                    date_window.rangeBetween(-7, -7)
                ),
            }
        )
        .withColumn(
            "year_to_date_delay", delay_sum.over(ytd_window).cast("decimal(30,3)")
        )
    )


def delay_concentration(facts: DataFrame) -> DataFrame:
    """Bucket delayed station-hours into 100 equal-size bands, worst first, with cumulative shares.

    To avoid sorting the facts, a histogram of delay values gives each value its exact range of
    positions. Rows of a value that spans several bands are split between them.
    """
    histogram = (
        facts.groupBy(F.col("delay_veh_hours").alias("value"))
        .agg(F.count("*").alias("facts"), F.sum("delay_veh_hours").alias("delay"))
        .filter("delay > 0")
    )
    rows_before = F.col("facts_before")
    row_count = F.col("facts")
    total_rows = F.col("facts_total")
    value, band = F.col("value"), F.col("band")

    def get_band(position: Column) -> Column:
        return divide_truncate(100 * position - 1, total_rows) + 1

    def count_rows_through(last_band: Column) -> Column:
        """Count the facts with this delay value in bands up to and including ``last_band``."""
        return F.least(
            F.greatest(
                divide_truncate(last_band * total_rows, 100) - rows_before, F.lit(0)
            ),
            row_count,
        )

    cumulative_delay = F.col("delay_before") + value * count_rows_through(band)
    return (
        with_running_totals(histogram, [], [value.desc()], ["facts", "delay"])
        .withColumn(
            "band",
            F.explode(
                F.sequence(get_band(rows_before + 1), get_band(rows_before + row_count))
            ),
        )
        .withColumn("in_band", count_rows_through(band) - count_rows_through(band - 1))
        .filter("in_band > 0")
        .groupBy(band.cast("int").alias("percent_band"))
        .agg(
            F.sum("in_band").alias("hourly_rows"),
            F.min(value).alias("min_delay"),
            F.max(value).alias("max_delay"),
            total(value * F.col("in_band"), "decimal(24,3)").alias("total_delay"),
            F.max(safe_divide(cumulative_delay, "delay_total")).alias(
                "cumulative_share"
            ),
        )
    )


def _filter_days_with_delay(daily: DataFrame) -> DataFrame:
    has_known_date = F.col("posted_date_sk") != UNKNOWN_DATE_KEY
    return daily.filter(has_known_date & F.isnotnull("total_delay_veh_hours"))
