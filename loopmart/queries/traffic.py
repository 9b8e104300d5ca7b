"""Corridor, queue, lane and speed analyses computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from loopmart.operators.latest import latest_per_key
from loopmart.queries.inputs import InputTables
from loopmart.reports.recurrence import split_recurring_delay
from loopmart.schemas import READING_KEY
from loopmart.sources.lanes import parse_lane_readings
from loopmart.sources.layouts import HOURLY_LAYOUT
from loopmart.sources.lines import parse_lines, split_rejects
from loopmart.traffic import (
    congestion,
    conservation,
    corridors,
    lanes,
    network,
    speeds,
    volumes,
)
from loopmart.warehouse.staging import deduplicate_inventory_snapshots


def downstream_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each mainline station to its downstream neighbor in the direction of travel.

    Stations more than two miles apart are too distant to share a queue and are not linked.
    """
    return network.build_downstream_links(InputTables(spark, data_dir).inventory)


def ramp_flow_by_mainline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily on-ramp and off-ramp flow by nearest mainline station."""
    inputs = InputTables(spark, data_dir)
    ramp_mapping_df = network.match_ramps_to_mainline(inputs.inventory)
    return network.aggregate_ramp_flow_by_mainline(
        inputs["raw_readings"], ramp_mapping_df
    )


def flow_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mainline station's daily flow, adjusted for ramps, with the downstream flow.

    A difference above 10% indicates a faulty detector or a ramp missing from the inventory.
    """
    inputs = InputTables(spark, data_dir)
    return conservation.compute_flow_balance(
        inputs.one_load_by_time.staging, inputs.inventory
    )


def lane_flow_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily peak flow per lane, using the lane count as of that date."""
    inputs = InputTables(spark, data_dir)
    snapshots_df = deduplicate_inventory_snapshots(inputs["raw_station_meta"])
    return volumes.peak_flow_per_lane(inputs.one_load.staging, snapshots_df)


def lane_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each station's lane utilization balance from the hourly files' per-lane fields.

    The warehouse load skips these fields. They reveal a faulty loop detector in a single lane,
    which understates the station's flow and delay while the station still appears active.
    """
    valid_df, _ = split_rejects(
        parse_lines(InputTables(spark, data_dir)["hour_lines"], HOURLY_LAYOUT),
        HOURLY_LAYOUT,
    )
    latest_df = latest_per_key(
        valid_df, READING_KEY, ["upload_date", "file_name", "line_no"]
    )
    return lanes.compute_lane_balance(parse_lane_readings(latest_df))


def annual_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily traffic and design hour volume per station and year, for road planning."""
    return volumes.annual_daily_traffic(InputTables(spark, data_dir).one_load.staging)


def corridor_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly travel time by freeway direction and district."""
    return corridors.compute_travel_times(
        InputTables(spark, data_dir).one_load_by_time.staging
    )


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buffer time commuters must plan for, by corridor, year and period."""
    holidays_df = InputTables(spark, data_dir)["holidays"]
    return corridors.compute_travel_time_reliability(
        corridor_travel_time(spark, data_dir), holidays_df
    )


def carpool_lane_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carpool lane time savings in minutes per mile, by corridor, year and period."""
    return corridors.compute_carpool_time_savings(
        InputTables(spark, data_dir).one_load_by_time.staging
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's congested hours into episodes.

    An hour is congested below 35 mph. A gap of more than one hour starts a new episode.
    """
    return congestion.find_congestion_episodes(
        InputTables(spark, data_dir).one_load.facts
    )


def active_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where queues begin: congested stations with much faster traffic directly downstream."""
    facts_df = InputTables(spark, data_dir).one_load_by_time.facts
    return congestion.find_active_bottlenecks(
        facts_df, downstream_links(spark, data_dir)
    )


def queue_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each queue's delay to the station at the head of the queue.

    This ranks stations by the congestion they cause rather than the delay measured at them.
    """
    facts_df = InputTables(spark, data_dir).one_load_by_time.facts
    return congestion.attribute_queue_delay(facts_df, downstream_links(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of congestion across adjacent stations and consecutive hours."""
    facts_df = InputTables(spark, data_dir).one_load.facts
    return congestion.find_congestion_regions(
        facts_df, downstream_links(spark, data_dir)
    )


def bottleneck_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-delay bottlenecks within one mile of each other into yearly hotspots."""
    inputs = InputTables(spark, data_dir)
    return congestion.find_hotspots(inputs.bottlenecks(inputs.one_load))


def calibrated_free_flow_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delay based on each station's free-flow speed with delay based on a fixed 65 mph.

    The fixed reference speed overstates delay on roads with a lower free-flow speed.
    """
    return speeds.calibrated_delay(InputTables(spark, data_dir).one_load.staging)


def recurring_delay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each corridor's yearly delay into recurring and non-recurring components.

    Recurring delay reflects insufficient capacity; non-recurring delay reflects incidents.
    """
    inputs = InputTables(spark, data_dir)
    return split_recurring_delay(inputs.one_load.facts, inputs["holidays"])


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly speeds far below the baseline for their station, day type and hour."""
    return speeds.detect_speed_anomalies(InputTables(spark, data_dir).one_load.staging)


def speed_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed on occupancy for each mainline station.

    The fit estimates free-flow speed (at zero occupancy) and jam occupancy (at zero speed).
    """
    return speeds.fit_speed_occupancy_regression(
        InputTables(spark, data_dir).one_load.staging
    )
