"""Per-station traffic volume metrics, computed from deduplicated readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import hourly_total, mean, safe_divide
from loopmart.functions.clock import hour_bitmask_agg, sample_date
from loopmart.functions.measures import has_plausible_flow
from loopmart.operators.latest import first_per_key, top_n_per_key
from loopmart.operators.materialize import checkpoint
from loopmart.operators.sequences import join_as_of
from loopmart.schemas import READING_KEY

# Roads are designed for the Nth-highest hourly volume of the year.
DESIGN_HOUR_RANK = 30


def peak_flow_per_lane(readings: DataFrame, inventory_history: DataFrame) -> DataFrame:
    """Compute each station's daily peak hourly flow per lane, using the lane count as of that day."""
    flows = readings.filter("total_flow_veh IS NOT NULL").select(
        "station_id",
        sample_date().alias("sample_date"),
        F.col("sample_datetime").alias("peak_time"),
        F.col("total_flow_veh").alias("peak_flow_veh"),
    )
    peaks = first_per_key(
        flows, ["station_id", "sample_date"], [F.desc("peak_flow_veh"), "peak_time"]
    )
    lane_counts = inventory_history.select(
        "station_id", "meta_effective_date", "lane_count"
    )
    with_lanes = join_as_of(
        peaks, lane_counts, ["station_id"], "sample_date", "meta_effective_date"
    )
    flow_per_lane = F.when(
        F.col("lane_count") > 0, safe_divide("peak_flow_veh", "lane_count")
    )
    return with_lanes.withColumn("peak_flow_per_lane", flow_per_lane)


def annual_daily_traffic(readings: DataFrame) -> DataFrame:
    """Compute annual average daily traffic (AADT) and design hour volume per station and year.

    Only station-years with at least one complete 24-hour day are included. ``daily_flow_veh``
    averages the complete days by weekday and month, then by weekday, then overall, so that detector
    outages in winter or on Sundays do not bias it. The design hour is the year's 30th busiest, and
    ``design_hour_share`` is its volume as a fraction of AADT.
    """
    station_year_keys = ["station_id", "year"]
    # Daily totals and design hours both read the flows, which may be expensive to deduplicate.
    flows = checkpoint(
        readings.filter(has_plausible_flow()).select(*READING_KEY, "total_flow_veh")
    )
    hourly_flows = flows.withColumn("year", F.year("sample_datetime"))
    complete_days = (
        hourly_flows.groupBy(*station_year_keys, sample_date().alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(hour_bitmask_agg()).alias("hours"),
            hourly_total("total_flow_veh", "decimal(22,2)").alias("flow"),
        )
        .filter("readings = 24 AND hours = 24")
    )
    averages = (
        complete_days.groupBy(
            *station_year_keys, F.weekday("day").alias("weekday"), F.month("day")
        )
        .agg(F.count("*").alias("days"), mean("flow").alias("flow"))
        .groupBy(*station_year_keys, "weekday")
        .agg(F.sum("days").alias("days"), F.avg("flow").alias("flow"))
        .groupBy(*station_year_keys)
        .agg(
            F.sum("days").alias("complete_days"), F.avg("flow").alias("daily_flow_veh")
        )
    )
    design_hours = (
        top_n_per_key(
            hourly_flows,
            station_year_keys,
            [F.desc("total_flow_veh")],
            DESIGN_HOUR_RANK,
            "place",
        )
        .filter(F.col("place") == DESIGN_HOUR_RANK)
        .select(
            *station_year_keys, F.col("total_flow_veh").alias("design_hour_flow_veh")
        )
    )
    return averages.join(design_hours, station_year_keys, "left").withColumn(
        "design_hour_share", safe_divide("design_hour_flow_veh", "daily_flow_veh")
    )
