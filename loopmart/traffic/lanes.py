"""Traffic distribution across the lanes of each station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.aggregates import safe_divide, total


def compute_lane_balance(lane_readings: DataFrame) -> DataFrame:
    """Compute each lane's flow, share of station flow and speed from deduplicated lane readings.

    ``load_ratio`` is 1 when a lane's hourly flow equals the station's per-lane average.
    ``silent_hours`` counts the hours in which the station had traffic and the lane had none. A high
    count suggests a faulty loop detector, which the station total would mask. Speed is weighted by
    flow. Hours with a null or negative lane flow are excluded.
    """
    flow = F.col("lane_flow_veh")
    speed = F.col("lane_speed_mph")
    flow_weight = F.when(speed > 0, flow)
    # Each window partition has one row per lane.
    station_window = Window.partitionBy("station_id")
    hour_share = safe_divide("hours", F.sum("hours").over(station_window))
    return (
        lane_readings.filter(flow >= 0)
        .groupBy("station_id", "lane_no")
        .agg(
            F.count("*").alias("hours"),
            F.count_if((flow == 0) & (F.col("total_flow_veh") > 0)).alias(
                "silent_hours"
            ),
            total(flow, "decimal(22,2)").alias("flow_veh"),
            safe_divide(F.sum(flow_weight * speed), F.sum(flow_weight)).alias(
                "avg_speed_mph"
            ),
        )
        .withColumn(
            "flow_share",
            safe_divide("flow_veh", F.sum("flow_veh").over(station_window)),
        )
        .withColumn("load_ratio", safe_divide("flow_share", hour_share))
    )
