"""The station dimension, maintained as a slowly changing dimension (SCD).

Freeway, direction, district and type come from the readings, and a change opens a new version
(Type 2). The other attributes come from the inventory and are overwritten in place (Type 1).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.clock import timestamp_ntz_literal
from loopmart.functions.labels import default_station_name
from loopmart.operators.latest import latest_per_key
from loopmart.operators.merge import assign_surrogate_keys, update
from loopmart.operators.ranking import with_position
from loopmart.schemas import (
    INVENTORY_VALUES,
    LINEAGE,
    VERSIONED_STATIONS,
    STATION_PROFILES,
    STATION_TRACKED_ATTRIBUTES,
)
from loopmart.warehouse.digest import aggregate_readings

INVENTORY_ENRICHMENT_COLUMNS = [
    name for name in INVENTORY_VALUES if name not in STATION_TRACKED_ATTRIBUTES
]

# The longest period for which a million-line file still aggregates to one row per station.
_AGGREGATION_PERIOD_DAYS = 100


def station_profiles(raw: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest reading's tracked attributes per station and any ``group_columns``.

    Ranking sorts a task's entire input, so the readings are pre-aggregated to about one row per
    station and file.
    """
    return _get_latest_profiles(
        aggregate_readings(raw, *group_columns, days=_AGGREGATION_PERIOD_DAYS),
        *group_columns,
    )


def _get_latest_profiles(raw: DataFrame, *group_columns: str) -> DataFrame:
    latest = latest_per_key(
        raw, ["station_id", *group_columns], ["sample_datetime", *LINEAGE]
    )
    return latest.withColumnsRenamed(
        {"sample_datetime": "last_sample", "lane_type": "station_type"}
    ).select(*STATION_PROFILES, *group_columns)


def merge_profiles(existing_profiles: DataFrame, raw: DataFrame) -> DataFrame:
    """Upsert the profiles from a batch, so that a load avoids a full scan of staging.

    Late-arriving older readings are ignored. A redelivery of the latest reading replaces it, since
    an existing profile has no lineage and therefore ranks last in a tie.
    """
    profile_readings = existing_profiles.withColumnsRenamed(
        {"last_sample": "sample_datetime", "station_type": "lane_type"}
    )
    return _get_latest_profiles(
        raw.unionByName(profile_readings, allowMissingColumns=True)
    )


def has_profile_changes(stations: DataFrame, profiles: DataFrame) -> bool:
    """Return whether merging the profiles would close or open any version."""
    current = stations.filter("is_current").select(
        F.col("station_nk").alias("station_id"), tracked_attributes().alias("_current")
    )
    joined = profiles.join(current, "station_id", "left")
    return not joined.filter(
        ~tracked_attributes().eqNullSafe(F.col("_current"))
    ).isEmpty()


def tracked_attributes() -> Column:
    """Return a struct of the SCD Type 2 attributes, treating null, -1 and '' as equivalent."""
    null_defaults = {"string": F.lit(""), "bigint": F.lit(-1)}
    return F.struct(
        *[
            F.coalesce(name, null_defaults[dtype])
            for name, dtype in STATION_TRACKED_ATTRIBUTES.items()
        ]
    )


def merge_stations(
    stations: DataFrame, profiles: DataFrame, run_ts: datetime
) -> DataFrame:
    """Apply an SCD Type 2 merge of the profiles: close outdated versions and open new ones."""
    updated_stations = close_versions(stations, profiles, run_ts)
    return updated_stations.unionByName(
        open_versions(updated_stations, profiles, run_ts)
    )


def close_versions(
    stations: DataFrame, profiles: DataFrame, run_ts: datetime
) -> DataFrame:
    """Close current versions that differ from their profile at ``run_ts``, and return all rows."""
    incoming = profiles.select(
        F.col("station_id").alias("station_nk"), tracked_attributes().alias("_seen")
    )
    is_outdated = F.col("is_current") & (F.col("_seen") != tracked_attributes())
    updates = {
        "effective_to": timestamp_ntz_literal(run_ts),
        "is_current": F.lit(False),
    }
    updated_stations = update(
        stations.join(incoming, "station_nk", "left"), is_outdated, updates
    )
    return updated_stations.select(*VERSIONED_STATIONS)


def open_versions(
    stations: DataFrame, profiles: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return a current row with a new surrogate key for each profiled station that has none."""
    version_summary = stations.groupBy(F.col("station_nk").alias("station_id")).agg(
        F.max("version_no").alias("last_version"),
        F.bool_or("is_current").alias("has_current"),
    )
    run_ts_col = timestamp_ntz_literal(run_ts)
    new_versions = (
        profiles.join(version_summary, "station_id", "left")
        .filter("has_current IS NOT TRUE")
        .withColumns(
            {
                "version_no": F.zeroifnull("last_version") + 1,
                "effective_from": run_ts_col,
                "effective_to": F.lit(None).cast("timestamp_ntz"),
                "is_current": F.lit(True),
                "created_at": run_ts_col,
            }
        )
    )
    keyed_versions = assign_surrogate_keys(
        profiles_to_station_rows(new_versions), stations, "station_sk", ["station_nk"]
    )
    return keyed_versions.select(*VERSIONED_STATIONS)


def restore_versions(stations: DataFrame, versions: DataFrame) -> DataFrame:
    """Rebuild the dimension with only the given versions, which have no surrogate keys yet.

    A version that matches a stored row on station, version number and tracked attributes keeps that
    row's surrogate key and inventory attributes. The others get new keys.
    """
    preserved_columns = ["station_sk", *INVENTORY_ENRICHMENT_COLUMNS]
    join_keys = ["station_nk", "version_no", "_tracked"]
    tracked = {"_tracked": tracked_attributes()}
    existing_versions = stations.withColumns(tracked).select(
        *join_keys, *preserved_columns
    )
    target_versions = versions.withColumns(
        tracked | {"created_at": F.col("effective_from")}
    )
    new_versions = assign_surrogate_keys(
        target_versions.join(existing_versions, join_keys, "left_anti"),
        stations,
        "station_sk",
        join_keys[:2],
    )
    return (
        target_versions.drop(*preserved_columns)
        .join(existing_versions, join_keys)
        .unionByName(new_versions)
        .select(*VERSIONED_STATIONS)
    )


def profiles_to_station_rows(profiles: DataFrame) -> DataFrame:
    """Convert profiles to dimension rows with a default name and null inventory attributes."""
    null_columns = {
        name: F.lit(None).cast(INVENTORY_VALUES[name])
        for name in INVENTORY_ENRICHMENT_COLUMNS
    }
    station_rows = profiles.withColumns(
        null_columns | {"station_name": default_station_name()}
    )
    return station_rows.withColumnRenamed("station_id", "station_nk")


def enrich_stations(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Overwrite current rows in place (SCD Type 1) from an inventory with one row per station.

    Nulls also overwrite existing values, except for the station name.
    """
    inventory_attributes = inventory.select(
        F.col("station_id").alias("station_nk"),
        F.struct(*INVENTORY_ENRICHMENT_COLUMNS).alias("_listed"),
    )
    updates = {name: F.col(f"_listed.{name}") for name in INVENTORY_ENRICHMENT_COLUMNS}
    updates["station_name"] = F.coalesce("_listed.station_name", "station_name")
    enriched = update(
        stations.join(inventory_attributes, "station_nk", "left"),
        F.col("is_current") & F.isnotnull("_listed"),
        updates,
    )
    return enriched.select(*stations.columns)


def add_version_numbers(stations: DataFrame) -> DataFrame:
    """Backfill ``version_no`` in surrogate key order for a dimension stored without it."""
    numbered = with_position(stations, ["station_nk"], ["station_sk"], "version_no")
    versioned_stations = numbered.withColumn(
        "version_no", F.col("version_no").cast("int")
    )
    return versioned_stations.select(*VERSIONED_STATIONS)
