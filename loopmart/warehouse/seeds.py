"""Seed dimensions built from rules and static reference data rather than from the readings."""

from calendar import FRIDAY, MONDAY, THURSDAY
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart import schemas
from loopmart.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    UNKNOWN_DATE_KEY,
    date_attributes,
    date_to_int,
    hour_attributes,
)
from loopmart.sources.tables import literal_table

# California's highway districts: number, name, region and headquarters.
DISTRICTS = (
    (1, "North Coast", "NorCal", "Eureka"),
    (2, "Northeast", "NorCal", "Redding"),
    (3, "Marysville/Sacramento", "NorCal", "Marysville"),
    (4, "Bay Area", "NorCal", "Oakland"),
    (5, "Central Coast", "Central", "San Luis Obispo"),
    (6, "Central Valley", "Central", "Fresno"),
    (7, "Los Angeles County", "SoCal", "Los Angeles"),
    (8, "Inland Empire", "SoCal", "San Bernardino"),
    (9, "Eastern Sierra", "Central", "Bishop"),
    (10, "San Joaquin Valley", "Central", "Stockton"),
    (11, "San Diego/Imperial", "SoCal", "San Diego"),
    (12, "Orange County", "SoCal", "Irvine"),
)

# Federal and state holidays. Each falls on its month and day or, if a weekday is given, on the
# first such weekday on or after it. For example, the third Monday is the first from the 15th on.
HOLIDAY_RULES = (
    ("New Year's Day", 1, 1, None, "FEDERAL", True),
    ("Martin Luther King Jr. Day", 1, 15, MONDAY, "FEDERAL", False),
    ("Presidents' Day", 2, 15, MONDAY, "FEDERAL", False),
    ("Cesar Chavez Day", 3, 31, None, "STATE", False),
    ("Memorial Day", 5, 25, MONDAY, "FEDERAL", True),
    ("Juneteenth", 6, 19, None, "FEDERAL", False),
    ("Independence Day", 7, 4, None, "FEDERAL", True),
    ("Labor Day", 9, 1, MONDAY, "FEDERAL", True),
    ("Columbus / Indigenous Peoples Day", 10, 8, MONDAY, "FEDERAL", False),
    ("Veterans Day", 11, 11, None, "FEDERAL", False),
    ("Thanksgiving", 11, 22, THURSDAY, "FEDERAL", True),
    ("Day After Thanksgiving", 11, 23, FRIDAY, "STATE", True),
    ("Christmas Day", 12, 25, None, "FEDERAL", True),
)
_RULE_COLUMNS = {
    "holiday_name": "string",
    "month_no": "int",
    "day_no": "int",
    "on_weekday": "int",
    "holiday_type": "string",
    "is_travel_heavy": "boolean",
}
HOLIDAY_YEARS = range(2022, 2027)

# Fridays before a Saturday holiday that existing reports treat as non-holidays.
NOT_OBSERVED = (date(2021, 12, 31), date(2026, 7, 3))


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end``, plus an unknown member for other dates."""
    if not date(1900, 1, 1) < start <= end:
        raise ValueError(
            "a calendar must start after 1900-01-01, and not end before it starts"
        )
    day_offsets = spark.range(-1, (end - start).days + 1, numPartitions=1)
    date_key = date_to_int(f"date_add(DATE '{start}', INT(id))")
    date_keys = day_offsets.select(
        F.when(F.col("id") < 0, UNKNOWN_DATE_KEY).otherwise(date_key).alias("date_sk")
    )
    attributes = [name for name in schemas.DATES if name != "date_sk"]
    return date_keys.withColumns(date_attributes(*attributes, key="date_sk"))


def build_time_of_day_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per hour of the day, with its label, period and daylight flag."""
    hour_keys = spark.range(24, numPartitions=1).selectExpr("INT(id) AS hour_sk")
    attributes = [name for name in schemas.HOURS if name != "hour_sk"]
    return hour_keys.withColumns(hour_attributes(*attributes))


def build_district_dimension(spark: SparkSession) -> DataFrame:
    """Build the district dimension from the built-in list."""
    return literal_table(spark, DISTRICTS, schemas.DISTRICTS)


def build_holiday_dimension(
    spark: SparkSession,
    years: Iterable[int] = HOLIDAY_YEARS,
    not_observed: Iterable[date] = NOT_OBSERVED,
) -> DataFrame:
    """Build holidays for ``years``. Weekend holidays are also observed on the nearest weekday."""
    earliest_date = "make_date(year, month_no, day_no)"
    holidays = (
        literal_table(spark, HOLIDAY_RULES, _RULE_COLUMNS)
        .withColumn("year", F.explode(F.lit(list(years))))
        .withColumn(
            "holiday_date",
            F.expr(
                f"date_add({earliest_date}, coalesce(pmod(on_weekday - weekday({earliest_date}), 7), 0))"
            ),
        )
        .select(*schemas.HOLIDAYS)
    )
    observed = holidays.filter("dayname(holiday_date) IN ('Sat', 'Sun')").selectExpr(
        "date_add(holiday_date, IF(dayname(holiday_date) = 'Sat', -1, 1)) AS holiday_date",
        "holiday_name || ' (Observed)' AS holiday_name",
        "'OBSERVED' AS holiday_type",
        "is_travel_heavy",
    )
    return holidays.unionByName(
        observed.filter(~F.col("holiday_date").isin(list(not_observed)))
    )
