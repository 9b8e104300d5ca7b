"""Row counts and control totals for validating a load."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, total
from loopmart.functions.calendar import date_attributes, date_key
from loopmart.schemas import (
    FACT_DIMENSION_KEYS,
    LINEAGE,
    READING_KEY,
    ROAD_KEY,
    STATION_TRACKED_ATTRIBUTES,
)
from loopmart.sources.file_names import classify_files, original_file_name
from loopmart.sources.layouts import HOURLY_LAYOUT, INVENTORY_LAYOUT, FileLayout
from loopmart.sources.lines import is_data_line
from loopmart.sources.tables import literal_table
from loopmart.warehouse.derived import SingleLoad
from loopmart.warehouse.star import Star
from loopmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def build_file_load_report(parsed_lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Report the row counts, first error line and load status of each uploaded file."""
    is_data = is_data_line(layout)
    status = (
        F.when(F.col("rows_rejected") == 0, "LOADED")
        .when(F.col("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return (
        parsed_lines.withColumn(
            "error_line", F.when(is_data & F.isnotnull("field_no"), F.col("line_no"))
        )
        .groupBy(F.lit(layout.kind).alias("kind"), "file_name", "upload_date")
        .agg(
            F.count_if(is_data).alias("rows_parsed"),
            (F.count_if(is_data) - F.count("error_line")).alias("rows_loaded"),
            F.count("error_line").alias("rows_rejected"),
            F.min("error_line").alias("first_error_line"),
        )
        .withColumn("status", status)
    )


def count_rows_by_year(**tables: DataFrame) -> DataFrame:
    """Count rows per year, in year order, with one column per table named after its keyword.

    Facts and rollup rows are grouped by posted date, and readings by sample time.
    """
    tagged_dfs = [
        df.select(_year_column(df).alias("year"), F.lit(name).alias("source"))
        for name, df in tables.items()
    ]
    return _sort_by_year(
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("year")
        .agg(*[F.count_if(F.col("source") == name).alias(name) for name in tables])
    )


def count_expected_rows_by_year(load: SingleLoad) -> DataFrame:
    """Count the raw, staging, fact and rollup rows a load would write per year, in one pass."""
    location = F.struct(*ROAD_KEY, F.zeroifnull("district").alias("district_sk"))
    count_columns = ("raw_rows", "staged_rows", "hourly_rows")
    return _sort_by_year(
        load.by_station.groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max_by(location, F.struct(*LINEAGE)).alias("place"),
        )
        .select("*", "place.*", date_key("sample_datetime").alias("posted_date_sk"))
        .groupBy(
            "station_id",
            *FACT_DIMENSION_KEYS,
            F.year("sample_datetime").alias("sample_year"),
        )
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("readings"))
        .join(load.roads.withColumn("is_loaded", F.lit(True)), list(ROAD_KEY), "left")
        .selectExpr(
            "station_id",
            *FACT_DIMENSION_KEYS,
            f"""stack(2, sample_year, copies, readings, 0L,
                      INT(posted_date_sk DIV 10000), 0L, 0L, IF(is_loaded, readings, 0L))
                AS (year, {", ".join(count_columns)})""",
        )
        .groupBy("year", "station_id", *FACT_DIMENSION_KEYS)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .filter("staged_rows + hourly_rows > 0")
        .groupBy("year")
        .agg(
            *[F.sum(name).alias(name) for name in count_columns],
            F.count_if(F.col("hourly_rows") > 0).alias("daily_rows"),
        )
    )


def log_row_counts(star: Star) -> None:
    """Log the total fact count and the rollup row count for each year."""
    yearly_counts = count_rows_by_year(
        hourly_rows=star.facts, daily_rows=star.daily
    ).collect()
    log.info("hourly facts: %d", sum(row.hourly_rows for row in yearly_counts))
    for row in yearly_counts:
        log.info("daily rows in %d: %d", row.year, row.daily_rows)


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's row count and total flow (null if it has no flow column)."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        flow = (
            F.col("total_flow_veh") if "total_flow_veh" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(flow, "decimal(26,2)").alias("total_flow_veh"),
        )

    return reduce(
        DataFrame.unionByName,
        [summarize_table(name, df) for name, df in tables.items()],
    )


def fact_and_rollup_totals(star: Star) -> DataFrame:
    """Compute totals for the stored facts and rollup, whose flows match after a correct load."""
    return compute_table_totals({"facts": star.facts, "rollup": star.daily})


def compute_warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts and total flow for the six tables that a load maintains."""
    return compute_table_totals(
        {
            "raw": warehouse.raw_readings.read(),
            "staging": warehouse.staging.read(),
            "stations": warehouse.stations.read(),
            "freeways": warehouse.freeways.read(),
            "facts": warehouse.facts.read(),
            "rollup": warehouse.daily.read(),
        }
    )


def preview_district_summary(district_summary: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest rows of the district scorecard, for spot-checking a new load."""
    return district_summary.orderBy(
        F.desc("year"), F.desc("month"), "district_sk"
    ).limit(limit)


def with_reading_counts(
    dimension: DataFrame, join_key: str, raw_readings: DataFrame, key_expr: Column
) -> DataFrame:
    """Add ``raw_rows`` to a dimension: the number of readings ``key_expr`` maps to each key."""
    counts = raw_readings.groupBy(key_expr.alias(join_key)).agg(
        F.count("*").alias("raw_rows")
    )
    return dimension.join(counts, join_key, "left").fillna(0, ["raw_rows"])


def list_seeded_members(districts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Union the manually maintained district and holiday dimensions for review."""
    district_rows = districts.selectExpr(
        "'district' AS dimension",
        "STRING(district_sk) AS member_key",
        "district_name AS name",
        "region AS category",
        "hq_city",
    )
    holiday_rows = holidays.selectExpr(
        "'holiday' AS dimension",
        "STRING(holiday_date) AS member_key",
        "holiday_name AS name",
        "holiday_type AS category",
        "is_travel_heavy",
    )
    return district_rows.unionByName(holiday_rows, allowMissingColumns=True)


def station_totals(star: Star) -> DataFrame:
    """Return each station's current attributes, fact and rollup row counts, and total delay."""
    fact_totals = star.facts.groupBy("station_id").agg(
        F.count("*").alias("hourly_rows"),
        hourly_total("delay_veh_hours", "decimal(24,3)").alias("total_delay_veh_hours"),
    )
    rollup_counts = star.daily.groupBy("station_id").agg(
        F.count("*").alias("daily_rows")
    )
    return (
        star.stations.filter("is_current")
        .withColumnRenamed("station_nk", "station_id")
        .join(fact_totals, "station_id", "left")
        .join(rollup_counts, "station_id", "left")
        .selectExpr(
            "station_id",
            *STATION_TRACKED_ATTRIBUTES,
            "station_name",
            "lane_count",
            "latitude",
            "longitude",
            "coalesce(hourly_rows, 0) AS hourly_rows",
            "coalesce(daily_rows, 0) AS daily_rows",
            "total_delay_veh_hours",
        )
    )


def compute_date_totals(star: Star, moved_rows_by_date: Mapping[int, int]) -> DataFrame:
    """Compute stored totals for each date with facts, including the number of facts moved to it."""
    join_key = "posted_date_sk"
    moved_counts = literal_table(
        star.warehouse.spark,
        moved_rows_by_date.items(),
        {join_key: "int", "moved_rows": "bigint"},
    )
    dates = star.warehouse.dates.read().selectExpr(
        f"date_sk AS {join_key}", "full_date", "day_name"
    )
    holidays = star.holidays.selectExpr("holiday_date AS full_date", "holiday_name")
    rollup_totals = star.daily.groupBy(join_key).agg(
        F.count("*").alias("daily_rows"),
        total("total_flow_veh", "decimal(26,2)").alias("total_flow_veh"),
        total("total_delay_veh_hours", "decimal(26,3)").alias("total_delay_veh_hours"),
    )
    return (
        dates.join(holidays, "full_date", "left")
        .join(
            star.facts.groupBy(join_key).agg(F.count("*").alias("hourly_rows")),
            join_key,
            "right",
        )
        .join(moved_counts, join_key, "left")
        .join(rollup_totals, join_key, "left")
        .fillna(0, ["moved_rows", "daily_rows"])
    )


def compute_district_day_totals(facts: DataFrame) -> DataFrame:
    """Compute control totals per date and district, which file layout changes must not affect."""
    district_day_key = ["posted_date_sk", "district_sk"]
    # Pre-aggregate by station and batch, since two distinct counts expand each input row into three.
    return (
        facts.groupBy(*district_day_key, "station_id", "ingest_batch_id")
        .agg(
            F.count("*").alias("hours"),
            hourly_total("total_flow_veh", "decimal(22,2)").alias("flow"),
            hourly_total("delay_veh_hours", "decimal(24,3)").alias("delay"),
        )
        .groupBy(*district_day_key)
        .agg(
            F.sum("hours").alias("hourly_rows"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("ingest_batch_id").alias("batches"),
            F.max("ingest_batch_id").alias("last_batch_id"),
            total("flow", "decimal(22,2)").alias("total_flow_veh"),
            total("delay", "decimal(24,3)").alias("total_delay_veh_hours"),
        )
    )


def build_backfill_report(warehouse: Warehouse) -> DataFrame:
    """Report file counts, row counts per stage and delay for each year in the loaded file names."""
    file_counts = (
        classify_files(warehouse.load_history.read())
        .withColumn("name", original_file_name())
        .groupBy("year")
        .agg(
            F.expr(
                f"count(DISTINCT IF(kind = '{HOURLY_LAYOUT.kind}', name, NULL)) AS hour_files"
            ),
            F.expr(
                f"count(DISTINCT IF(kind = '{INVENTORY_LAYOUT.kind}', name, NULL)) AS meta_files"
            ),
        )
    )
    facts = warehouse.facts.read()
    row_counts = count_rows_by_year(
        meta_rows=classify_files(warehouse.raw_inventory.read()),
        raw_rows=warehouse.raw_readings.read(),
        hourly_rows=facts,
        daily_rows=warehouse.daily.read(),
    )
    yearly_delay = facts.groupBy(_year_column(facts).alias("year")).agg(
        hourly_total("delay_veh_hours", "decimal(24,3)").alias("total_delay_veh_hours")
    )
    return (
        file_counts.join(row_counts, "year", "left")
        .fillna(0)
        .join(yearly_delay, "year", "left")
    )


def _year_column(df: DataFrame) -> Column:
    if "year" in df.columns:
        return F.col("year")
    if "posted_date_sk" in df.columns:
        return date_attributes("year")["year"]
    return F.year("sample_datetime")


def _sort_by_year(counts: DataFrame) -> DataFrame:
    """Sort the counts (one row per year) in one partition to avoid sampling and an extra shuffle."""
    return counts.coalesce(1).orderBy("year")
