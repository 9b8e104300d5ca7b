"""Aggregations for the dashboard's charts, map and filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, mean, safe_divide, total
from loopmart.functions.calendar import date_attributes
from loopmart.functions.geo import has_valid_coordinates
from loopmart.functions.labels import freeway_label
from loopmart.operators.latest import top_n_per_key
from loopmart.operators.materialize import checkpoint
from loopmart.schemas import ROAD_KEY


def delay_by_day_of_month(day_vs_night_df: DataFrame) -> DataFrame:
    """Sum delay by day of month and time class across all months."""
    return day_vs_night_df.groupBy(
        F.day("full_date").alias("day_of_month"), "time_class"
    ).agg(
        total("total_delay_veh_hours", "decimal(30,3)").alias("total_delay_veh_hours")
    )


def weekday_heatmap(day_vs_night_df: DataFrame) -> DataFrame:
    """Sum the average delay per vehicle by day of week, pivoted on time class."""
    return (
        day_vs_night_df.withColumn("time_class", F.lower("time_class"))
        .groupBy("day_name")
        .pivot("time_class", ["daylight", "night"])
        .agg(total("avg_delay_min_per_veh", "decimal(32,9)"))
    )


def weekend_split(day_vs_night_df: DataFrame) -> DataFrame:
    """Sum the average delay per vehicle by weekend flag and time class."""
    return day_vs_night_df.groupBy("is_weekend", "time_class").agg(
        total("avg_delay_min_per_veh", "decimal(32,9)").alias(
            "sum_avg_delay_min_per_veh"
        )
    )


def freeway_hour_heatmap(facts_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Aggregate each freeway direction by hour of day across all dates, flagging its peak delay hour."""
    delay_rank_window = Window.partitionBy(*ROAD_KEY).orderBy(
        F.desc("total_delay_veh_hours"), "hour_sk"
    )
    return (
        facts_df.join(districts_df, "district_sk", "left_semi")
        .groupBy(*ROAD_KEY, "hour_sk")
        .agg(
            F.count("*").alias("hourly_rows"),
            mean("avg_speed_mph").alias("avg_speed_mph"),
            mean("delay_min_per_veh").alias("avg_delay_min_per_veh"),
            hourly_total("delay_veh_hours", "decimal(24,3)").alias(
                "total_delay_veh_hours"
            ),
        )
        .withColumn("place", F.row_number().over(delay_rank_window))
        .withColumn(
            "is_worst_hour", F.expr("(place = 1 AND total_delay_veh_hours > 0) IS TRUE")
        )
        .select(freeway_label().alias("freeway_label"), "*")
        .drop(*ROAD_KEY, "place")
    )


def district_hours(facts_df: DataFrame) -> DataFrame:
    """Aggregate coverage, speed, delay and flow by district, date and hour from pre-filtered facts."""
    return facts_df.groupBy("district_sk", "posted_date_sk", "hour_sk").agg(
        F.count("*").alias("hourly_rows"),
        F.count_distinct("station_id").alias("stations"),
        mean("avg_speed_mph", "decimal(24,8)").alias("avg_speed_mph"),
        hourly_total("delay_veh_hours", "decimal(24,3)").alias("total_delay_veh_hours"),
        hourly_total("total_flow_veh", "decimal(22,2)").alias("total_flow_veh"),
    )


def top_bottlenecks(
    bottlenecks_df: DataFrame, top_n: int = 20, year: int | None = None
) -> DataFrame:
    """Return the top N bottlenecks for one or every year, with their share of that year's delay."""
    filtered_df = checkpoint(
        bottlenecks_df if year is None else bottlenecks_df.filter(F.col("year") == year)
    )
    yearly_totals_df = filtered_df.groupBy("year").agg(
        F.sum("sum_delay_veh_hours").alias("year_delay")
    )
    order_by = [F.desc("sum_delay_veh_hours"), "station_id", "district_name", "region"]
    return (
        top_n_per_key(filtered_df, ["year"], order_by, top_n, "delay_rank")
        .join(yearly_totals_df, "year")
        .select(
            "year",
            "delay_rank",
            "station_id",
            "station_name",
            *ROAD_KEY,
            "district_name",
            "latitude",
            "longitude",
            "days_observed",
            "sum_delay_veh_hours",
            safe_divide("sum_delay_veh_hours", "year_delay").alias("share_of_year"),
        )
    )


def delay_map_grid(
    daily_df: DataFrame, inventory_df: DataFrame, cells_per_degree: int = 20
) -> DataFrame:
    """Aggregate yearly delay by map grid cell, with each cell's highest-delay station."""
    station_cells_df = inventory_df.filter(has_valid_coordinates()).select(
        "station_id",
        F.floor(cells_per_degree * F.col("latitude")).cast("int").alias("cell_row"),
        F.floor(cells_per_degree * F.col("longitude")).cast("int").alias("cell_col"),
    )
    return (
        daily_df.filter("total_delay_veh_hours IS NOT NULL")
        .withColumns(date_attributes("year"))
        .groupBy("station_id", "year")
        .agg(F.sum("total_delay_veh_hours").alias("delay"))
        .join(station_cells_df, "station_id")
        .groupBy("year", "cell_row", "cell_col")
        .agg(
            F.count("*").alias("stations"),
            total("delay", "decimal(26,3)").alias("total_delay_veh_hours"),
            F.expr(
                "min_by(station_id, struct(-delay, station_id)) AS worst_station_id"
            ),
        )
    )


def delay_subtotals(daily_df: DataFrame, districts_df: DataFrame) -> DataFrame:
    """Compute yearly totals at each level of the network, region, district and freeway hierarchy."""
    measure_types = {
        "total_delay_veh_hours": "decimal(26,3)",
        "total_vmt": "decimal(28,3)",
        "total_vht": "decimal(28,3)",
    }
    hierarchy_cols = ["year", "region", "district_sk", "freeway"]
    grouping_level = (
        F.when(F.grouping("region") == 1, "ALL")
        .when(F.grouping("district_sk") == 1, "REGION")
        .when(F.grouping("freeway") == 1, "DISTRICT")
        .otherwise("FREEWAY")
    )
    # Pre-aggregate to station-year grain because grouping sets duplicate each row once per level.
    station_years_df = (
        daily_df.withColumns(date_attributes("year"))
        .groupBy("year", "district_sk", "freeway", "station_id")
        .agg(*[F.sum(name).alias(name) for name in measure_types])
    )
    return (
        station_years_df.join(districts_df, "district_sk")
        .groupingSets(
            [hierarchy_cols[: depth + 1] for depth in range(len(hierarchy_cols))],
            *hierarchy_cols,
        )
        .agg(
            grouping_level.alias("level"),
            F.count_distinct("station_id").alias("stations"),
            *[
                total(name, sql_type).alias(name)
                for name, sql_type in measure_types.items()
            ],
        )
        .select("year", "level", *hierarchy_cols[1:], "stations", *measure_types)
    )
