"""Uniqueness and referential integrity checks for the star schema, as Parquet enforces neither."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.operators.materialize import checkpoint
from loopmart.schemas import FACT_DIMENSION_KEYS, READING_KEY
from loopmart.warehouse.facts import roll_up
from loopmart.warehouse.freeways import FREEWAY_KEY
from loopmart.warehouse.star import Star


def broken_rules(star: Star) -> DataFrame:
    """Count the keys that violate each integrity rule, per table.

    Source data can violate only the "known district" rule, by referencing a nonexistent district.
    Any other violation indicates data corruption.
    """
    freeways = star.warehouse.freeways.read()
    hours = star.warehouse.hours.read()
    dates = star.warehouse.dates.read().withColumnRenamed("date_sk", "posted_date_sk")
    # The rollup is much smaller than the facts and retains every foreign key except the hour.
    rollup = checkpoint(roll_up(star.facts))
    current_version_counts = star.stations.groupBy("station_nk").agg(
        F.count_if("is_current").alias("versions")
    )
    violations = {
        ("staging", "unique station and time"): _find_duplicate_keys(
            star.readings, READING_KEY
        ),
        ("staging", "holds every raw reading"): _find_orphan_keys(
            star.raw, star.readings, READING_KEY
        ),
        ("stations", "unique key"): _find_duplicate_keys(star.stations, ["station_sk"]),
        ("stations", "one current version"): current_version_counts.filter(
            "versions <> 1"
        ),
        ("freeways", "unique key"): _find_duplicate_keys(freeways, ["freeway_sk"]),
        ("freeways", "unique number and direction"): _find_duplicate_keys(
            freeways, FREEWAY_KEY
        ),
        ("dates", "unique key"): _find_duplicate_keys(dates, ["posted_date_sk"]),
        ("dates", "unique day"): _find_duplicate_keys(dates, ["full_date"]),
        ("hours", "unique key"): _find_duplicate_keys(hours, ["hour_sk"]),
        ("districts", "unique key"): _find_duplicate_keys(
            star.districts, ["district_sk"]
        ),
        ("holidays", "unique key"): _find_duplicate_keys(
            star.holidays, ["holiday_date"]
        ),
        ("facts", "unique key"): _find_duplicate_keys(
            star.facts, ["station_sk", "sample_datetime"]
        ),
        ("facts", "known hour"): _find_orphan_keys(star.facts, hours, ["hour_sk"]),
        ("facts", "known station"): _find_orphan_keys(
            rollup, star.stations, ["station_sk"]
        ),
        ("facts", "known freeway"): _find_orphan_keys(rollup, freeways, ["freeway_sk"]),
        ("facts", "known district"): _find_orphan_keys(
            rollup, star.districts, ["district_sk"]
        ),
        ("facts", "known date"): _find_orphan_keys(rollup, dates, ["posted_date_sk"]),
        ("rollup", "unique key"): _find_duplicate_keys(
            star.daily, ["station_sk", *FACT_DIMENSION_KEYS]
        ),
        ("rollup", "agrees with the facts"): _find_stale_dates(star.daily, rollup),
    }
    violation_counts = [
        violating_keys.agg(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("violations"),
        )
        for (table, rule), violating_keys in violations.items()
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def _find_duplicate_keys(df: DataFrame, keys: Collection[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")


def _find_orphan_keys(
    df: DataFrame, reference_df: DataFrame, keys: Collection[str]
) -> DataFrame:
    return df.select(*keys).distinct().join(reference_df, list(keys), "left_anti")


def _find_stale_dates(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Find dates where the stored and recomputed rows differ, including in duplicate counts."""
    columns = recomputed.columns
    return (
        stored.select(*columns, F.lit(1).alias("side"))
        .unionByName(recomputed.withColumn("side", F.lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus <> 0")
        .select("posted_date_sk")
        .distinct()
    )
