"""Detector health checks, gap detection and interpolation of short gaps in speed readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import safe_divide
from loopmart.functions.calendar import in_calendar
from loopmart.functions.clock import (
    MICROS_PER_HOUR,
    epoch_micros,
    epoch_hour_to_timestamp,
    hour_bitmask_agg,
    sample_date,
)
from loopmart.functions.fixed_point import divide_truncate
from loopmart.operators.materialize import checkpoint
from loopmart.operators.sequences import with_previous
from loopmart.schemas import READING_KEY

MAX_PLAUSIBLE_MPH = 100
STUCK_READINGS = 6
MIN_PCT_OBSERVED = 50


def diagnose_detector_health(readings: DataFrame) -> DataFrame:
    """Assign a health status to each station-day of deduplicated readings.

    The first matching status applies:

    - DEAD: no vehicles were counted.
    - IMPLAUSIBLE: a measure is out of range.
    - STUCK: the same flow and occupancy occur at least ``STUCK_READINGS`` times.
    - LOW_OBSERVED: the values are mostly imputed.
    - INCOMPLETE: some hours are missing.
    - GOOD: none of the above.
    """
    flow = F.col("total_flow_veh")
    occupancy = F.col("avg_occupancy")
    speed = F.col("avg_speed_mph")
    is_negative = F.least(flow, occupancy, speed) < 0
    is_implausible = is_negative | (occupancy > 1) | (speed > MAX_PLAUSIBLE_MPH)
    station_day_key = ["station_id", "sample_date"]
    value_counts = (
        readings.withColumn("sample_date", sample_date())
        .groupBy(*station_day_key, flow, occupancy)
        .agg(
            F.count("*").alias("times"),
            F.bool_or(is_implausible).alias("is_implausible"),
            hour_bitmask_agg().alias("hours"),
            F.sum("pct_observed").alias("pct_sum"),
            F.count("pct_observed").alias("pct_count"),
        )
    )
    is_stuck = (flow > 0) & occupancy.isNotNull() & (F.col("times") >= STUCK_READINGS)
    is_well_observed = F.sum("pct_sum") >= MIN_PCT_OBSERVED * F.sum("pct_count")
    status = (
        F.when(F.count_if(flow > 0) == 0, "DEAD")
        .when(F.bool_or("is_implausible"), "IMPLAUSIBLE")
        .when(F.bool_or(is_stuck), "STUCK")
        .when(~is_well_observed.eqNullSafe(True), "LOW_OBSERVED")
        .when(F.bit_count(F.bit_or("hours")) < 24, "INCOMPLETE")
        .otherwise("GOOD")
    )
    return value_counts.groupBy(*station_day_key).agg(
        F.sum("times").alias("readings"),
        safe_divide(F.sum("pct_sum"), F.sum("pct_count")).alias("avg_pct_observed"),
        status.alias("status"),
    )


def find_reading_gaps(readings: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each station's readings, within the calendar range.

    A gap shared by all stations suggests a missing export rather than a faulty detector.
    The input may contain duplicates, since each station-day is first reduced to an hour bitmask.
    """
    station_days = checkpoint(
        readings.filter(in_calendar("sample_datetime"))
        .groupBy("station_id", F.unix_date(sample_date()).alias("day"))
        .agg(hour_bitmask_agg().alias("hours"))
    )
    network_days = station_days.groupBy("day").agg(F.bit_or("hours").alias("hours"))
    network_gaps = _find_gaps(network_days).withColumn("is_network_gap", F.lit(True))
    # A station has readings on both sides of its gap, so a network-wide gap matches on both bounds.
    # Broadcasting is safe because the calendar range limits the number of network gaps.
    return (
        _find_gaps(station_days, "station_id")
        .join(F.broadcast(network_gaps), ["first_hour", "last_hour"], "left")
        .select(
            "station_id",
            epoch_hour_to_timestamp("first_hour").alias("gap_start"),
            epoch_hour_to_timestamp("last_hour").alias("gap_end"),
            F.expr("BIGINT(last_hour - first_hour + 1) AS missing_hours"),
            F.expr("is_network_gap IS TRUE AS is_network_gap"),
        )
    )


def fill_speed_gaps(readings: DataFrame, max_gap_hours: int = 5) -> DataFrame:
    """Linearly interpolate speeds for gaps of up to ``max_gap_hours`` between usable readings.

    Expects deduplicated readings and uses only those taken exactly on the hour. ``had_reading``
    distinguishes a reading with an unusable speed from a missing reading.
    """
    micros = epoch_micros()
    hourly_readings = readings.filter(micros % MICROS_PER_HOUR == 0).select(
        *READING_KEY,
        divide_truncate(micros, MICROS_PER_HOUR).alias("hour"),
        F.col("avg_speed_mph").alias("speed"),
        F.expr("(avg_speed_mph > 0) IS TRUE AS is_usable"),
    )
    # Find both the readings that end a gap and those with an unusable speed in a single pass.
    partition_keys = ["station_id", "is_usable"]
    lagged = with_previous(
        hourly_readings, partition_keys, "hour", max_gap_hours + 1, ["speed"]
    )
    candidates = checkpoint(lagged.filter("step > 1 OR NOT is_usable"))
    gap_ends = candidates.filter("is_usable")
    unusable = candidates.filter("NOT is_usable")
    weighted_speed_sum = F.expr("previous_speed * back + speed * (step - back)")
    interpolated = gap_ends.withColumn(
        "back", F.expr("explode(sequence(1, step - 1))")
    ).select(
        "station_id",
        epoch_hour_to_timestamp("hour - back").alias("sample_datetime"),
        safe_divide(weighted_speed_sum, "step").alias("filled_speed_mph"),
        F.expr("INT(step - 1) AS hole_hours"),
    )
    return interpolated.join(unusable, list(READING_KEY), "left").selectExpr(
        *interpolated.columns, "hour IS NOT NULL AS had_reading"
    )


def _find_gaps(daily_bitmasks: DataFrame, *keys: str) -> DataFrame:
    """Find ranges of missing hours, given one ``hours`` bitmask per key and calendar ``day``."""
    hour_mask = F.col("hours")

    def get_boundary_hours(neighbour_mask: Column) -> Column:
        boundary_mask = hour_mask.bitwiseAND(F.bitwise_not(neighbour_mask))
        return F.filter(
            F.sequence(F.lit(0), F.lit(23)),
            lambda hour: F.getbit(boundary_mask, hour) == 1,
        )

    # A run of readings starts where the previous hour is missing and ends where the next is missing.
    runs = F.arrays_zip(
        get_boundary_hours(F.shiftleft(hour_mask, 1)).alias("start"),
        get_boundary_hours(F.shiftright(hour_mask, 1)).alias("end"),
    )
    start, end = (24 * F.col("day") + F.col(bound) for bound in ("start", "end"))
    previous_end = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    return (
        daily_bitmasks.select(*keys, "day", F.inline(runs))
        .select(
            *keys,
            (previous_end + 1).alias("first_hour"),
            (start - 1).alias("last_hour"),
        )
        .filter("first_hour <= last_hour")
    )
