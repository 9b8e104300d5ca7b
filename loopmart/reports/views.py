"""The five published views.

All views exclude facts whose district is not in the district dimension. Means are unweighted
and include zero and negative values. Each view aggregates on narrow keys first and attaches names
and calendar attributes to the much smaller result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, mean, alias_columns, total
from loopmart.functions.labels import time_class
from loopmart.schemas import FACT_DIMENSION_KEYS, ROAD_KEY, STATION_VERSION_KEY
from loopmart.warehouse.attributes import DEFAULT_ATTRIBUTES, DimensionAttributes
from loopmart.warehouse.star import Star

MIN_BOTTLENECK_DAYS = 10

_DISTRICT_COLUMNS = ("district_name", "region")
_DATE_COLUMNS = ("full_date", "year", "month", "day_name", "is_weekend")
_HOUR_COLUMNS = ("hour_label", "peak_period", "is_peak", "is_daylight_approx")
_STATION_COLUMNS = (
    "station_name",
    *ROAD_KEY,
    "station_type",
    "lane_count",
    "latitude",
    "longitude",
)


def wait_by_freeway_hour(
    facts: DataFrame,
    districts: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Aggregate speed, delay and flow by freeway direction, district, date and hour."""
    measures = _hourly_measures()
    return (
        facts.groupBy(*FACT_DIMENSION_KEYS, "hour_sk")
        .agg(*alias_columns(measures))
        .join(districts, "district_sk")
        .transform(attributes.of_date, *_DATE_COLUMNS)
        .transform(attributes.of_hour, *_HOUR_COLUMNS)
        .transform(attributes.of_road)
        .selectExpr(
            "posted_date_sk",
            *_DATE_COLUMNS,
            "freeway_label",
            "freeway AS freeway_number",
            "direction_of_travel",
            "district_sk",
            *_DISTRICT_COLUMNS,
            "hour_sk",
            *_HOUR_COLUMNS,
            *measures,
        )
    )


def holiday_vs_normal(
    daily: DataFrame,
    districts: DataFrame,
    holidays: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Aggregate daily speed, delay and flow by freeway direction and district; label holidays."""
    date_columns = ("full_date", "year", "month_name", "day_name")
    measures = {
        "avg_speed_mph": mean("avg_speed_mph", "decimal(24,8)"),
        "avg_peak_hour_speed_mph": mean("peak_hour_speed_mph", "decimal(24,8)"),
        "total_delay_veh_hours": total("total_delay_veh_hours", "decimal(26,3)"),
        "total_flow_veh": total("total_flow_veh", "decimal(26,2)"),
    }
    return (
        daily.join(districts, "district_sk")
        .transform(attributes.of_road)
        .groupBy("posted_date_sk", "freeway_label", *_DISTRICT_COLUMNS)
        .agg(*alias_columns(measures))
        .transform(attributes.of_date, *date_columns)
        .join(holidays, F.expr("full_date = holiday_date"), "left")
        .selectExpr(
            *date_columns,
            "freeway_label",
            *_DISTRICT_COLUMNS,
            "IF(holiday_date IS NULL, 'NON_HOLIDAY', 'HOLIDAY') AS day_class",
            "coalesce(holiday_name, '') AS holiday_name",
            "coalesce(is_travel_heavy, false) AS is_travel_heavy",
            *measures,
        )
    )


def day_vs_night(
    facts: DataFrame,
    districts: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Aggregate daylight and night traffic by district and date, using the fixed daylight hours."""
    measures = _hourly_measures() | {"hourly_rows": F.count("*")}
    return (
        attributes.of_hour(facts, "is_daylight_approx")
        .withColumn("time_class", time_class("is_daylight_approx"))
        .groupBy("posted_date_sk", "district_sk", "time_class")
        .agg(*alias_columns(measures))
        .join(districts, "district_sk")
        .transform(attributes.of_date, *_DATE_COLUMNS)
        .select(
            *_DATE_COLUMNS, "district_sk", *_DISTRICT_COLUMNS, "time_class", *measures
        )
    )


def bottlenecks(
    daily: DataFrame,
    stations: DataFrame,
    districts: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
    min_days: int = MIN_BOTTLENECK_DAYS,
) -> DataFrame:
    """Aggregate yearly delay by mainline station and district.

    Each group needs at least ``min_days`` days with a non-null delay. Only days loaded under a
    station's current version count.
    """
    mainline_stations = stations.filter(
        "is_current AND station_type = 'ML'"
    ).selectExpr("station_nk AS station_id", "version_no", *_STATION_COLUMNS)
    measures = {
        "days_observed": F.count("*"),
        "avg_speed_mph": mean("avg_speed_mph", "decimal(24,8)"),
        "avg_peak_hour_speed_mph": mean("peak_hour_speed_mph", "decimal(24,8)"),
        "avg_daily_delay_veh_hours": mean("total_delay_veh_hours", "decimal(32,9)"),
        "sum_delay_veh_hours": total("total_delay_veh_hours", "decimal(26,3)"),
        "sum_total_flow_veh": total("total_flow_veh", "decimal(26,2)"),
    }
    return (
        daily.filter("total_delay_veh_hours IS NOT NULL")
        .join(districts, "district_sk")
        .transform(attributes.of_date, "year")
        .groupBy(*STATION_VERSION_KEY, *_DISTRICT_COLUMNS, "year")
        .agg(*alias_columns(measures))
        .filter(F.col("days_observed") >= min_days)
        .join(mainline_stations, list(STATION_VERSION_KEY))
        .select(
            *STATION_VERSION_KEY,
            *_STATION_COLUMNS,
            *_DISTRICT_COLUMNS,
            "year",
            *measures,
        )
    )


def sort_by_delay_desc(bottleneck_rows: DataFrame) -> DataFrame:
    """Sort bottlenecks by total delay in descending order."""
    return bottleneck_rows.orderBy(F.desc("sum_delay_veh_hours"), "station_id", "year")


def station_bottlenecks(
    daily: DataFrame,
    stations: DataFrame,
    districts: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Return all bottlenecks, highest delay first, with coordinates for mapping."""
    return sort_by_delay_desc(
        bottlenecks(daily, stations, districts, attributes).drop("version_no")
    )


def district_summary(
    daily: DataFrame,
    districts: DataFrame,
    attributes: DimensionAttributes = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Build the monthly scorecard for each district. A station is counted once per version."""
    month_columns = ("year", "month", "month_name")
    measures = {
        "stations_observed": F.count_distinct(*STATION_VERSION_KEY),
        "days_observed": F.count_distinct("posted_date_sk"),
        "avg_speed_mph": mean("avg_speed_mph", "decimal(24,8)"),
        "total_delay_veh_hours": total("total_delay_veh_hours", "decimal(26,3)"),
        "total_flow_veh": total("total_flow_veh", "decimal(26,2)"),
        "total_vmt": total("total_vmt", "decimal(28,3)"),
    }
    return (
        attributes.of_date(daily, *month_columns)
        .groupBy(*month_columns, "district_sk")
        .agg(*alias_columns(measures))
        .join(districts, "district_sk")
        .select(*month_columns, "district_sk", *_DISTRICT_COLUMNS, *measures)
    )


VIEWS: dict[str, Callable[[Star], DataFrame]] = {
    "wait_by_freeway_hour": lambda s: wait_by_freeway_hour(
        s.facts, s.districts, s.attributes
    ),
    "holiday_vs_normal": lambda s: holiday_vs_normal(
        s.daily, s.districts, s.holidays, s.attributes
    ),
    "day_vs_night": lambda s: day_vs_night(s.facts, s.districts, s.attributes),
    "station_bottlenecks": lambda s: station_bottlenecks(
        s.daily, s.stations, s.districts, s.attributes
    ),
    "district_summary": lambda s: district_summary(s.daily, s.districts, s.attributes),
}


def _hourly_measures() -> dict[str, Column]:
    return {
        "avg_speed_mph": mean("avg_speed_mph", "decimal(24,8)"),
        "avg_delay_min_per_veh": mean("delay_min_per_veh", "decimal(26,9)"),
        "total_delay_veh_hours": hourly_total("delay_veh_hours", "decimal(24,3)"),
        "total_flow_veh": hourly_total("total_flow_veh", "decimal(22,2)"),
    }
