"""Audits of the station dimension and the station inventory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date
from loopmart.operators.materialize import checkpoint
from loopmart.operators.ranking import with_next, with_position
from loopmart.operators.sequences import merge_chains, merge_runs
from loopmart.schemas import ROAD_KEY, STATION_TRACKED_ATTRIBUTES

# A change to any of these between inventory snapshots starts a new station version.
PHYSICAL_ATTRIBUTES = (
    *ROAD_KEY,
    "station_type",
    "lane_count",
    "abs_pm",
    "latitude",
    "longitude",
)


def audit_station_versions(stations: DataFrame) -> DataFrame:
    """Check that each station has one current row and valid versions without gaps or overlaps."""
    ranked_versions = with_position(
        stations.select(
            "station_nk", "station_sk", "effective_from", "effective_to", "is_current"
        ),
        ["station_nk"],
        ["effective_from", "station_sk"],
        "position",
    )
    start, end, next_start = map(
        F.col, ("effective_from", "effective_to", "next_effective_from")
    )
    is_invalid = (F.col("is_current") != end.isNull()) | (end < start)
    overlaps_next = next_start.isNotNull() & (end.isNull() | (end > next_start))
    return (
        with_next(ranked_versions, ["station_nk"], "position", ["effective_from"])
        .groupBy("station_nk")
        .agg(
            F.count("*").alias("versions"),
            F.count_if("is_current").alias("current_rows"),
            F.count_if(is_invalid).alias("bad_rows"),
            F.count_if(end < next_start).alias("gaps"),
            F.count_if(overlaps_next).alias("overlapping_pairs"),
        )
        .selectExpr(
            "*",
            "current_rows = 1 AND bad_rows + gaps + overlapping_pairs = 0 AS is_sound",
        )
    )


def derive_reported_periods(readings: DataFrame) -> DataFrame:
    """Group each station's deduplicated readings into periods of constant road, district and type.

    The dimension dates changes by load time and misses any that are reverted before the next load.
    These periods use sample time instead. To avoid sorting a station's full history in one task,
    regardless of its size or number of changes, runs are first merged within each day. Only those
    daily runs are then numbered and merged across days.
    """
    sample_time = F.col("sample_datetime")
    keys = ["station_id", *STATION_TRACKED_ATTRIBUTES]
    samples = readings.withColumnRenamed("lane_type", "station_type").withColumns(
        {
            "day": sample_date(),
            "first_sample": sample_time,
            "last_sample": sample_time,
            "readings": F.lit(1),
        }
    )
    aggregations = {"first_sample": F.min, "last_sample": F.max, "readings": F.sum}
    runs = merge_runs(
        samples,
        ["station_id", "day"],
        "first_sample",
        list(STATION_TRACKED_ATTRIBUTES),
        aggregations,
    )
    daily_runs = checkpoint(runs.select(*keys, *aggregations))
    numbered_runs = with_position(
        daily_runs, ["station_id"], ["first_sample"], "chain_start"
    ).withColumn("chain_reach", F.col("chain_start") + 1)
    periods = merge_chains(numbered_runs, keys, aggregations, longest_step=1)
    return with_position(
        periods, ["station_id"], ["chain_start"], "period_no"
    ).selectExpr(
        "station_id",
        "INT(period_no) AS period_no",
        *STATION_TRACKED_ATTRIBUTES,
        *aggregations,
    )


def build_inventory_history(editions: DataFrame) -> DataFrame:
    """Build effective-dated station versions from one inventory row per station and date."""
    snapshots = editions.withColumns(
        {"valid_from": F.col("meta_effective_date"), "editions": F.lit(1)}
    )
    aggregations = {"valid_from": F.min, "editions": F.sum}
    version_window = Window.partitionBy("station_id").orderBy("run_no")
    return merge_runs(
        snapshots, ["station_id"], "valid_from", PHYSICAL_ATTRIBUTES, aggregations
    ).select(
        "station_id",
        F.col("run_no").alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        "editions",
        *PHYSICAL_ATTRIBUTES,
    )


def check_inventory_conflicts(profiles: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare each station's latest reading with its latest inventory row and flag mismatches."""
    has_readings = F.isnotnull("last_sample")
    has_metadata = F.isnotnull("meta_effective_date")

    def flag_mismatch(column: str) -> Column:
        is_equal = F.equal_null(f"reported.{column}", f"listed.{column}")
        return F.when(has_readings & has_metadata, ~is_equal)

    mismatch_flags = {
        "freeway_differs": flag_mismatch("freeway"),
        "direction_differs": flag_mismatch("direction_of_travel"),
        "district_differs": flag_mismatch("district"),
        "type_differs": flag_mismatch("station_type"),
    }
    status = (
        F.when(~has_metadata, "NO_METADATA")
        .when(~has_readings, "NO_READINGS")
        .when(F.greatest(*mismatch_flags), "DIFFERS")
        .otherwise("AGREES")
    )
    return (
        profiles.alias("reported")
        .join(inventory.alias("listed"), "station_id", "full")
        .withColumns(mismatch_flags)
        .select(
            "station_id",
            status.alias("status"),
            *mismatch_flags,
            "last_sample",
            "meta_effective_date",
        )
    )
