"""Per-station speed baselines and anomaly detection.

All functions expect deduplicated readings. Exact per-station quantiles are computed from speed
histograms. Speeds have two decimal places, so histogram size stays bounded as history grows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import alias_columns, safe_divide
from loopmart.functions.calendar import is_weekend
from loopmart.functions.fixed_point import to_unscaled
from loopmart.functions.measures import (
    STANDARD_DELAY,
    DelayModel,
    is_mainline_with_speed,
)
from loopmart.operators.ranking import with_quantile
from loopmart.schemas import READING_KEY

FREE_FLOW_PERCENTILE = 85
MIN_NIGHT_READINGS = 20


def calibrated_delay(
    readings: DataFrame, model: DelayModel = STANDARD_DELAY
) -> DataFrame:
    """Compute yearly delay per station against both the calibrated and the fixed free-flow speed.

    The calibrated speed is the station's 85th percentile speed between 22:00 and 06:00. Delay is
    linear in vehicle-miles, so one histogram of vehicle-miles by speed yields both the calibrated
    speed and the delays.
    """
    speed = F.col("avg_speed_mph")
    vehicle_miles = model.length().cast("double") * F.col("total_flow_veh").cast(
        "double"
    )
    histogram = (
        readings.filter(speed > 0)
        .groupBy("station_id", F.year("sample_datetime").alias("year"), speed)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(~F.hour("sample_datetime").between(6, 21)).alias("at_night"),
            F.sum(F.greatest(vehicle_miles, F.lit(0))).alias("miles"),
            F.sum(F.least(vehicle_miles, F.lit(0))).alias("negative_miles"),
        )
    )
    has_min_readings = (
        F.sum("at_night").over(Window.partitionBy("station_id")) >= MIN_NIGHT_READINGS
    )
    calibrated_speed = F.when(has_min_readings, F.col("night_speed")).otherwise(
        model.free_flow_speed()
    )

    def sum_delay(free_flow: Column) -> Column:
        # Delay is clamped at zero, so above free-flow speed only invalid negative miles contribute.
        delayed_miles = F.when(speed < free_flow, F.col("miles")).otherwise(
            F.col("negative_miles")
        )
        return F.sum(delayed_miles * safe_divide(free_flow - speed, free_flow * speed))

    calibrated = with_quantile(
        histogram,
        ["station_id"],
        "avg_speed_mph",
        FREE_FLOW_PERCENTILE,
        "night_speed",
        "at_night",
    )
    return (
        calibrated.withColumn("free_flow_speed_mph", calibrated_speed)
        .groupBy("station_id", "year", "free_flow_speed_mph")
        .agg(
            F.sum("readings").alias("readings"),
            sum_delay(model.free_flow_speed()).alias("delay_at_65"),
            sum_delay(F.col("free_flow_speed_mph")).alias("delay_at_own_speed"),
        )
    )


def detect_speed_anomalies(
    readings: DataFrame,
    min_readings: int = 10,
    min_drop_mph: int = 15,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Detect likely incidents: speeds far below the median for their station, day type and hour.

    Spread is measured by the median absolute deviation (MAD), which is robust to the incidents.

    Each group grows by one hourly reading per day, so the date range bounds its size. Both medians
    share one sort, and readings already partitioned by station need no shuffle.
    """
    baseline_window = Window.partitionBy("station_id", "hour", "is_weekend")
    speed_drop = F.col("drop_mph")

    def median(value: str) -> Column:
        # percentile_disc returns an input value, and a double preserves all six of its digits.
        median_expr = F.expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY DOUBLE({value}))"
        )
        return median_expr.over(baseline_window).cast("decimal(6,2)")

    speeds = readings.filter("avg_speed_mph > 0").select(
        *READING_KEY,
        "avg_speed_mph",
        F.hour("sample_datetime").alias("hour"),
        is_weekend().alias("is_weekend"),
    )
    baseline_cols = {
        "usual_speed_mph": median("avg_speed_mph"),
        "readings": F.count("*").over(baseline_window),
    }
    return (
        speeds.withColumns(baseline_cols)
        .filter(F.col("readings") >= min_readings)
        .withColumn(
            "drop_mph", F.expr("usual_speed_mph - avg_speed_mph").cast("decimal(6,2)")
        )
        .withColumn("usual_spread_mph", median("abs(drop_mph)"))
        .filter(
            (speed_drop > min_drop_mph)
            & (speed_drop > mad_multiplier * F.col("usual_spread_mph"))
        )
        .select(
            *READING_KEY,
            "avg_speed_mph",
            "usual_speed_mph",
            "usual_spread_mph",
            "drop_mph",
        )
    )


def fit_speed_occupancy_regression(
    readings: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Fit a least-squares linear regression of speed on occupancy for each mainline station.

    Moments are summed exactly as unscaled integers, so floating-point error cannot affect the
    checks for a negative slope or zero variance.
    """
    unscaled = (
        readings.filter(is_mainline_with_speed())
        .filter("avg_occupancy > 0 AND avg_occupancy <= 1")
        .withColumn("x", to_unscaled(F.col("avg_occupancy"), 6))
        .withColumn("y", to_unscaled(F.col("avg_speed_mph"), 2))
    )
    x = F.col("x")
    y = F.col("y")
    slope = F.col("slope")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    moments = {name: F.sum(term.cast("decimal(18,0)")) for name, term in terms.items()}
    return (
        unscaled.groupBy("station_id")
        .agg(F.count("*").alias("readings"), *alias_columns(moments))
        .selectExpr(
            "station_id",
            "readings",
            "DOUBLE(x) / readings / 1e6 AS mean_occupancy",
            "DOUBLE(y) / readings / 1e2 AS mean_speed",
            "DOUBLE(readings * xx - x * x) / 1e12 AS occupancy_spread",
            "DOUBLE(readings * yy - y * y) / 1e4 AS speed_spread",
            "DOUBLE(readings * xy - x * y) / 1e8 AS joint_spread",
        )
        .filter((F.col("readings") >= min_readings) & (F.col("occupancy_spread") > 0))
        .withColumn("slope", safe_divide("joint_spread", "occupancy_spread"))
        .withColumn(
            "intercept_mph", F.col("mean_speed") - slope * F.col("mean_occupancy")
        )
        .select(
            "station_id",
            "readings",
            "intercept_mph",
            slope,
            (slope * safe_divide("joint_spread", "speed_spread")).alias("r_squared"),
            F.when(slope < 0, safe_divide("intercept_mph", -slope)).alias(
                "jam_occupancy"
            ),
        )
    )
