"""Reports computed directly from raw staging."""

from pyspark.sql import DataFrame, SparkSession

from loopmart.operators.materialize import new_scratch_dir
from loopmart.queries.inputs import InputTables, materialize_table
from loopmart.reports import dashboard, estimates, special_days, trends, views


def wait_by_freeway_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed, delay and flow by freeway direction, district, date and hour.

    This is the finest-grained view, used by dashboards to plot the morning and evening peaks.
    """
    inputs = InputTables(spark, data_dir)
    return views.wait_by_freeway_hour(inputs.one_load.facts, inputs["districts"])


def holiday_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily speed, delay and flow by freeway direction and district, with holiday labels."""
    inputs = InputTables(spark, data_dir)
    return views.holiday_vs_normal(
        inputs.one_load.daily, inputs["districts"], inputs["holidays"]
    )


def day_vs_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daylight and night traffic by district and date."""
    inputs = InputTables(spark, data_dir)
    return views.day_vs_night(inputs.one_load.facts, inputs["districts"])


def station_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mainline stations sorted by yearly delay in descending order.

    A station needs at least ten days with non-null delay in a year. Coordinates are included for
    mapping.
    """
    inputs = InputTables(spark, data_dir)
    return views.sort_by_delay_desc(
        inputs.bottlenecks(inputs.one_load).drop("version_no")
    )


def current_version_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bottlenecks from an incremental load, excluding expired station versions."""
    inputs = InputTables(spark, data_dir)
    return views.sort_by_delay_desc(inputs.bottlenecks(inputs.history)).select(
        "station_id",
        "version_no",
        "station_name",
        "freeway",
        "direction_of_travel",
        "district_name",
        "region",
        "year",
        "days_observed",
        "avg_speed_mph",
        "sum_delay_veh_hours",
        "sum_total_flow_veh",
    )


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, speed, delay, flow and vehicle-miles by district and month."""
    inputs = InputTables(spark, data_dir)
    return views.district_summary(inputs.one_load.daily, inputs["districts"])


def top_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bottlenecks by delay for each year."""
    inputs = InputTables(spark, data_dir)
    return dashboard.top_bottlenecks(inputs.bottlenecks(inputs.one_load))


def delay_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay by day of month, split into daylight and night."""
    return dashboard.delay_by_day_of_month(day_vs_night(spark, data_dir))


def weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay per vehicle by day of week, pivoted into daylight and night columns.

    Values are sums of daily district averages, matching the dashboard.
    """
    return dashboard.weekday_heatmap(day_vs_night(spark, data_dir))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend delay per vehicle, split into daylight and night."""
    return dashboard.weekend_split(day_vs_night(spark, data_dir))


def freeway_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed and delay by freeway direction and hour of day across all dates."""
    inputs = InputTables(spark, data_dir)
    return dashboard.freeway_hour_heatmap(inputs.one_load.facts, inputs["districts"])


def delay_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly delay by 0.05-degree grid cell, with each cell's highest-delay station."""
    inputs = InputTables(spark, data_dir)
    return dashboard.delay_map_grid(inputs.one_load.daily, inputs.inventory)


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly drill-down totals at the network, region, district and freeway levels."""
    inputs = InputTables(spark, data_dir)
    return dashboard.delay_subtotals(inputs.one_load.daily, inputs["districts"])


def yearly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total delay per year with the 2019 baseline.

    Totals are not adjusted for differences in station or date coverage.
    """
    return trends.yearly_delay(InputTables(spark, data_dir).one_load.facts)


def station_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily delay with its 2019 baseline and report its yearly rank change."""
    return trends.station_recovery(InputTables(spark, data_dir).one_load.daily)


def rolling_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay per freeway direction with a 7-day rolling average and year-to-date total."""
    return trends.rolling_delay_trend(InputTables(spark, data_dir).one_load.daily)


def delay_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total delay from the highest-delay station-hours, by percentile."""
    return trends.delay_concentration(InputTables(spark, data_dir).one_load.facts)


def holiday_weekday_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's delay with non-holidays on the same day of week within four weeks."""
    return special_days.weekday_baseline(holiday_vs_normal(spark, data_dir))


def delay_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with delay above the 95th percentile for their freeway direction and district."""
    return special_days.delay_outlier_days(holiday_vs_normal(spark, data_dir))


def seasonal_day_vs_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daylight and night traffic using each date's sunrise and sunset times.

    ``reclassified_rows`` counts the rows that the fixed daylight hours misclassify.
    """
    inputs = InputTables(spark, data_dir)
    return special_days.seasonal_day_vs_night(
        inputs.one_load.facts, inputs["districts"], inputs["sun_times"]
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of delay per vehicle by district, year and period of day."""
    return estimates.delay_percentiles(InputTables(spark, data_dir).one_load.facts)


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cardinality sketches per batch and use them to estimate distinct stations and hours.

    Sketches can be merged across batches, districts and years without rescanning the readings.
    """
    raw_df = InputTables(spark, data_dir)["raw_readings"]
    sketch_table = estimates.coverage_table(spark, new_scratch_dir(spark, "coverage"))
    sketch_table.replace_partitions(estimates.coverage_sketches(raw_df))
    return estimates.station_coverage(sketch_table.read())


def sampled_fact_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted fact sample stratified by district and year, and return its estimates.

    Each stratum is capped at 500 rows, which is enough for a lightweight dashboard.
    """
    sample_df = estimates.sample_facts(InputTables(spark, data_dir).one_load.facts)
    return estimates.sample_estimates(materialize_table(sample_df, "fact_sample"))
