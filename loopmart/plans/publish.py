"""Publish reports for SQL users and dashboards."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.aggregates import total
from loopmart.reports.views import VIEWS
from loopmart.sources.folders import list_child_names
from loopmart.sources.tables import read_parquet
from loopmart.warehouse.star import Star
from loopmart.warehouse.store import Warehouse

# These views read hourly facts and are too slow for a dashboard to query directly.
EXTRACTED_VIEWS = ("wait_by_freeway_hour", "day_vs_night")


def publish_views(star: Star) -> None:
    """Register the five report views as temporary views in the Spark session."""
    for name, build_view in VIEWS.items():
        build_view(star).createOrReplaceTempView(name)


def publish_tables(warehouse: Warehouse) -> None:
    """Register every warehouse table as a temporary view named after its folder."""
    for name, table in warehouse.tables.items():
        table.read().createOrReplaceTempView(name)


def refresh_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Materialize the published hourly views to ``folder/view=<name>`` and return the extracts.

    Each path always holds one extract, as plain Parquet with the view's schema. A refresh replaces
    it only once the write is complete, and leaves the rest of ``folder`` untouched.
    """
    return {name: _refresh_extract(spark, folder, name) for name in EXTRACTED_VIEWS}


def control_totals(spark: SparkSession, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, total delay and total flow per published view, using its extract if any."""
    summary_dfs = []
    for name in VIEWS:
        view_df = extracts[name] if name in extracts else spark.table(name)
        view_df = view_df.withColumnsRenamed(
            {
                "sum_delay_veh_hours": "total_delay_veh_hours",
                "sum_total_flow_veh": "total_flow_veh",
            }
        )
        summary_dfs.append(
            view_df.agg(
                F.lit(name).alias("view_name"),
                F.count("*").alias("row_count"),
                total("total_delay_veh_hours", "decimal(30,3)").alias(
                    "total_delay_veh_hours"
                ),
                total("total_flow_veh", "decimal(30,2)").alias("total_flow_veh"),
                F.lit(name in extracts).alias("has_extract"),
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def _refresh_extract(spark: SparkSession, folder: str, view_name: str) -> DataFrame:
    view_df = spark.table(view_name)
    path = f"{folder}/view={view_name}"
    old_files = list_child_names(spark, path)
    writer = (
        view_df.withColumn("view", F.lit(view_name))
        .write.partitionBy("view")
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
    # Dynamic partition overwrite leaves the partition untouched when the view is empty.
    if list_child_names(spark, path) == old_files:
        view_df.limit(0).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path, dict(view_df.dtypes))
