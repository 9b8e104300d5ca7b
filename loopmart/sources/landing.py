"""List the files in the landing area and select those that a run needs to load."""

import logging
import re
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import to_utc_timestamp_ntz, timestamp_ntz_literal
from loopmart.schemas import FILE_LISTING
from loopmart.sources import folders
from loopmart.sources.file_names import (
    landing_relative_path,
    classify_files,
    extract_file_name,
)
from loopmart.sources.layouts import HOURLY_LAYOUT
from loopmart.sources.tables import empty_table

LOAD_HISTORY_RETENTION = timedelta(days=64)

log = logging.getLogger(__name__)


def list_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the name, size, UTC modification time and ``paths`` of every non-empty landed file."""
    if not folders.exists(spark, landing_path):
        return empty_table(spark, FILE_LISTING | {"paths": "array<string>"})
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return (
        reader.load(folders.escape_glob(landing_path))
        .groupBy(
            extract_file_name(
                landing_relative_path(spark, landing_path, F.col("path"))
            ).alias("file_name")
        )
        .agg(
            F.sum("length").alias("size_bytes"),
            F.max(to_utc_timestamp_ntz("modificationTime")).alias("modified_at"),
            F.collect_list("path").alias("paths"),
        )
    )


def report_skipped_paths(spark: SparkSession, landing_path: str) -> list[str]:
    """Log a warning for each hidden path in the landing area and return those paths.

    A name that starts with ``_`` or ``.`` marks an upload in progress, and Spark does not read it.
    """
    skipped_paths = folders.list_hidden_paths(spark, landing_path)
    for path in skipped_paths:
        log.warning(
            "skipped %s: to load it, remove the leading _ or . from its name", path
        )
    return skipped_paths


def select_files_to_load(
    listing: DataFrame,
    history: DataFrame,
    run_ts: datetime,
    memory: timedelta | None = LOAD_HISTORY_RETENTION,
) -> DataFrame:
    """Return the listed files to load, each with a ``reason`` of NEW, CHANGED or EXPIRED.

    A file is skipped if it was loaded with its current size and modification time within the
    retention period ``memory`` before the run. With ``memory=None``, load history never expires.
    """
    loads_by_name = history.groupBy("file_name").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    loads_by_version = history.groupBy(*FILE_LISTING).agg(
        F.max("loaded_at").alias("same_loaded_at")
    )
    retention_cutoff = datetime.min if memory is None else run_ts - memory
    is_already_loaded = F.col("same_loaded_at") >= timestamp_ntz_literal(
        retention_cutoff
    )
    reason = (
        F.when(F.isnull("last_loaded_at"), "NEW")
        .when(F.isnull("same_loaded_at"), "CHANGED")
        .otherwise("EXPIRED")
    )
    return (
        listing.join(loads_by_version, list(FILE_LISTING), "left")
        .filter(~F.coalesce(is_already_loaded, F.lit(False)))
        .join(loads_by_name, "file_name", "left")
        .select(*listing.columns, reason.alias("reason"), "last_loaded_at")
    )


def summarize_files(listing: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by kind and year."""
    return (
        classify_files(listing)
        .groupBy("kind", "year")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.count_distinct("district").alias("districts"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def find_missing_exports(listing: DataFrame) -> DataFrame:
    """Find the missing months between each district's first and last hourly export.

    A month is missing if no file name matches it, or if all its files are empty. Those files are
    counted in ``empty_files``.
    """
    month = F.regexp_extract("file_name", r"_hour_\d{4}_(0[1-9]|1[0-2])[._][^/]*\z", 1)
    monthly_exports = (
        classify_files(listing)
        .filter((F.col("kind") == HOURLY_LAYOUT.kind) & (month != ""))
        .withColumn("month_index", 12 * F.col("year") + month.try_cast("int") - 1)
        .groupBy("district", "month_index")
        .agg(F.count("*").alias("files"), F.max("size_bytes").alias("largest"))
    )
    expected_months = (
        monthly_exports.groupBy("district")
        .agg(F.sequence(F.min("month_index"), F.max("month_index")).alias("months"))
        .select("district", F.explode("months").alias("month_index"))
    )
    return (
        expected_months.join(monthly_exports, ["district", "month_index"], "left")
        .filter("(largest > 0) IS NOT TRUE")
        .selectExpr(
            "district",
            "INT(month_index DIV 12) AS year",
            "month_index % 12 + 1 AS month",
            "coalesce(files, 0) AS empty_files",
        )
    )


def resolve_years(specs: Iterable[str], listing: DataFrame) -> list[int]:
    """Expand specs such as ``2018``, ``2020-2023`` or ``all`` into sorted, distinct years.

    Ranges are inclusive, and ``all`` means every year that has an hourly file in the listing.
    """
    years = set()
    for spec in specs:
        if spec == "all":
            hourly_files = _filter_regular_exports(listing).filter(
                F.col("kind") == HOURLY_LAYOUT.kind
            )
            years.update(
                row.year for row in hourly_files.select("year").distinct().collect()
            )
            continue
        bounds = re.fullmatch(r"([0-9]{4})(?:-([0-9]{4}))?", spec)
        if not bounds:
            raise ValueError(
                f"cannot read the years {spec!r}: write 2024, 2020-2024 or all"
            )
        start_year = int(bounds[1])
        end_year = int(bounds[2] or bounds[1])
        if start_year > end_year:
            raise ValueError(f"the years {spec!r} run backwards")
        years.update(range(start_year, end_year + 1))
    return sorted(years)


def filter_files_by_year(listing: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter a file listing to the regular exports for the given years."""
    return (
        _filter_regular_exports(listing)
        .filter(F.col("year").isin(list(years)))
        .select(*listing.columns)
    )


def _filter_regular_exports(listing: DataFrame) -> DataFrame:
    """Keep files whose kind, parsed from the name, matches their top-level folder."""
    return classify_files(listing).filter("startswith(file_name, kind || '/')")
