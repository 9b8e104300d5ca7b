"""Cluster stations by their weekday traffic profile, normalized for volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopmart.functions.aggregates import mean
from loopmart.functions.calendar import DAY_PERIODS, is_weekend
from loopmart.functions.measures import has_plausible_flow
from loopmart.functions.vectors import euclidean_distance, element_sum
from loopmart.operators.materialize import checkpoint

KMEANS_RUNS = 3


def build_weekday_profiles(readings: DataFrame) -> DataFrame:
    """Compute each hour's share of weekday flow for every station with data for all 24 hours."""
    return (
        readings.filter(~is_weekend())
        .filter(has_plausible_flow())
        .groupBy("station_id", F.hour("sample_datetime").alias("hour"))
        .agg(mean("total_flow_veh").alias("flow"))
        .groupBy("station_id")
        .agg(F.expr("sort_array(collect_list(struct(hour, flow))).flow AS flows"))
        .withColumn("day_flow", element_sum("flows"))
        .filter("size(flows) = 24 AND day_flow > 0")
        .selectExpr(
            "station_id", "transform(flows, flow -> flow / day_flow) AS profile"
        )
    )


def cluster_stations(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's k-means cluster, distance to the centroid and peak flow shares."""
    assignments = _assign_clusters(
        checkpoint(build_weekday_profiles(readings)), num_clusters
    )
    hourly_means = [F.avg(F.get("profile", hour)) for hour in range(24)]
    centroids = assignments.groupBy("cluster_no").agg(
        F.array(*hourly_means).alias("centre")
    )

    def period_share(period: str) -> Column:
        first_hour, last_hour = DAY_PERIODS[period]
        return element_sum(
            F.slice("profile", first_hour + 1, last_hour - first_hour + 1)
        )

    # Safe to broadcast: one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "station_id",
        period_share("AM_PEAK").alias("am_share"),
        period_share("PM_PEAK").alias("pm_share"),
        "cluster_no",
        euclidean_distance("profile", "centre").alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost k-means run, to guard against poor local optima."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    models = [
        KMeans(
            k=num_clusters, predictionCol="cluster_no", seed=seed, maxIter=100, tol=1e-9
        ).fit(features)
        for seed in range(KMEANS_RUNS)
    ]
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)
