"""Audits of the append-only, versioned fact table against the latest detector readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, safe_divide, total
from loopmart.functions.calendar import date_attributes
from loopmart.functions.measures import STANDARD_DELAY, DelayModel, Measures
from loopmart.operators.latest import latest_per_key
from loopmart.schemas import READING_KEY, STATION_VERSION_KEY


def unapplied_corrections(
    facts: DataFrame, staging: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Find hours whose staged flow, occupancy or speed differs from the latest fact.

    The result shows the fact and staged values side by side.
    """
    compared_columns = {
        "flow": "total_flow_veh",
        "occupancy": "avg_occupancy",
        "speed": "avg_speed_mph",
    }
    output_columns = {
        "batch_id": "ingest_batch_id",
        **compared_columns,
        "delay": "delay_veh_hours",
    }
    latest_facts = latest_per_key(facts, READING_KEY, ["version_no"]).select(
        *READING_KEY,
        *[
            F.col(column).alias(f"fact_{name}")
            for name, column in output_columns.items()
        ],
    )
    # Compare structs because struct comparison is null-safe, unlike scalar comparison.
    has_changed = F.struct(*[f"fact_{name}" for name in compared_columns]) != F.struct(
        *compared_columns.values()
    )
    return (
        latest_facts.join(staging, list(READING_KEY))
        .filter(has_changed)
        .withColumn("delay_veh_hours", Measures(model).delay_vehicle_hours())
        .withColumnsRenamed(
            {column: f"staged_{name}" for name, column in output_columns.items()}
        )
        .select(
            *READING_KEY,
            *[
                f"{source}_{name}"
                for name in output_columns
                for source in ("fact", "staged")
            ],
        )
    )


def find_double_counted_hours(facts: DataFrame) -> DataFrame:
    """Aggregate facts that were reloaded under a later station version, by station and date."""
    latest_first_window = Window.partitionBy(*READING_KEY).orderBy(F.desc("version_no"))
    return (
        facts.withColumn("copy_no", F.row_number().over(latest_first_window))
        .filter("copy_no > 1")
        .groupBy("station_id", "posted_date_sk")
        .agg(
            F.expr("count_if(copy_no = 2) AS hours"),
            F.count("*").alias("surplus_rows"),
            total("total_flow_veh", "decimal(22,2)").alias("surplus_flow_veh"),
            total("delay_veh_hours", "decimal(24,3)").alias("surplus_delay_veh_hours"),
        )
    )


def compute_closed_version_impact(
    daily: DataFrame, stations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute version counts, station counts and closed-version delay per district and month.

    The scorecard counts each version as a station, and the bottleneck list excludes closed versions.
    """
    closed_versions = stations.filter("NOT is_current").selectExpr(
        "station_nk AS station_id", "version_no", "true AS is_closed"
    )
    delay = F.zeroifnull("total_delay_veh_hours")
    closed_delay = F.when(F.col("is_closed"), delay).otherwise(0)
    return (
        daily.join(districts, "district_sk", "left_semi")
        .join(closed_versions, list(STATION_VERSION_KEY), "left")
        .withColumns(date_attributes("year", "month"))
        .groupBy("year", "month", "district_sk")
        .agg(
            F.count_distinct(*STATION_VERSION_KEY).alias("station_versions"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("posted_date_sk").alias("days_observed"),
            total(delay, "decimal(26,3)").alias("total_delay_veh_hours"),
            total(closed_delay, "decimal(26,3)").alias("closed_delay_veh_hours"),
        )
    )


def compute_imputed_delay(facts: DataFrame) -> DataFrame:
    """Compute the delay attributable to imputed values, per district and year.

    Each fact contributes ``100 - pct_observed`` percent of its delay. A null ``pct_observed`` is
    treated as fully imputed.
    """
    pct_observed = F.least(F.greatest("pct_observed", F.lit(0)), F.lit(100))
    weighted_delay_sum = F.sum(F.col("delay_veh_hours") * (100 - pct_observed))
    return (
        facts.filter("delay_veh_hours IS NOT NULL")
        .withColumns(date_attributes("year"))
        .groupBy("district_sk", "year")
        .agg(
            F.count("*").alias("hourly_rows"),
            F.count_if(pct_observed == 0).alias("unobserved_rows"),
            hourly_total("delay_veh_hours", "decimal(24,3)").alias(
                "total_delay_veh_hours"
            ),
            safe_divide(weighted_delay_sum, F.lit(100)).alias(
                "imputed_delay_veh_hours"
            ),
        )
        .withColumn(
            "imputed_share",
            safe_divide("imputed_delay_veh_hours", "total_delay_veh_hours"),
        )
    )
