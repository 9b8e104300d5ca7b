"""Impute missing hourly mainline speeds from flow and occupancy.

Speed is flow divided by occupancy, times a factor for vehicle length and lanes that is fitted per
station. Faulty counts can produce outliers, so the estimate is clamped to a range around the
network's mean speed at the same occupancy. That mean is also the fallback for stations with no
history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import mean, safe_divide
from loopmart.functions.measures import STANDARD_DELAY
from loopmart.models.weekly_pattern import before
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.schemas import READING_KEY

OCCUPANCY_BANDS = 50
MAX_DEVIATION_MPH = 15
SPEED_RANGE_MPH = (1, 100)


def estimate_speeds(readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on speeds before ``cutoff`` and estimate speeds for the remaining mainline readings.

    ``role`` is MISSING if no speed was measured, or HELD_OUT if one is available for evaluation.
    """
    speed = F.col("avg_speed_mph")
    band_mean = F.col("typical")
    valid_readings = checkpoint(
        readings.filter(
            "lane_type = 'ML' AND total_flow_veh > 0 AND avg_occupancy > 0"
        ).select(
            *READING_KEY,
            speed,
            (before(cutoff) & (speed > 0)).eqNullSafe(True).alias("is_training"),
            safe_divide("total_flow_veh", "avg_occupancy").alias("flow_per_occupancy"),
            F.floor(F.least("avg_occupancy", F.lit(1)) * OCCUPANCY_BANDS).alias("band"),
        )
    )
    training = valid_readings.filter("is_training")
    station_factors = training.groupBy("station_id").agg(
        F.percentile_approx(speed / F.col("flow_per_occupancy"), 0.5, 200).alias(
            "factor"
        )
    )
    band_speeds = training.groupBy("band").agg(mean(speed).alias("typical"))

    free_flow = STANDARD_DELAY.free_flow_speed()
    raw_estimate = F.coalesce(
        F.col("factor") * F.col("flow_per_occupancy"), band_mean, free_flow
    )
    clamped = _clamp(
        raw_estimate, band_mean - MAX_DEVIATION_MPH, band_mean + MAX_DEVIATION_MPH
    )
    return (
        valid_readings.filter("NOT is_training")
        .join(broadcast_if_small(station_factors), "station_id", "left")
        # Safe to broadcast: one row per occupancy band.
        .join(F.broadcast(band_speeds), "band", "left")
        .select(
            *READING_KEY,
            F.when(speed > 0, "HELD_OUT").otherwise("MISSING").alias("role"),
            speed,
            _clamp(clamped, *SPEED_RANGE_MPH).alias("estimated_speed_mph"),
        )
    )


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    """Clamp ``value`` between ``low`` and ``high``. Null bounds are ignored."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
