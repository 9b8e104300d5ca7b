"""Jobs that train models on raw staging and score the holdout readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loopmart.models import congestion_risk, profile_clusters
from loopmart.models import speed_forecast as forecasting
from loopmart.models.flow_index import flow_index
from loopmart.models.missing_speed import estimate_speeds
from loopmart.models.weekly_pattern import before
from loopmart.operators.materialize import new_scratch_dir
from loopmart.queries.inputs import InputTables

# Readings on or after this date form the holdout set.
HOLDOUT_CUTOFF_DATE = date(2024, 3, 11)


def speed_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_CUTOFF_DATE
) -> DataFrame:
    """Train and save the one-hour-ahead speed forecast model, then score the holdout set."""
    speeds_df = forecasting.get_mainline_speeds(
        InputTables(spark, data_dir).one_load.staging
    )
    model_path = new_scratch_dir(spark, "speed_forecast")
    forecasting.train(speeds_df, cutoff, model_path)
    return forecasting.forecast(speeds_df, cutoff, model_path)


def congestion_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_CUTOFF_DATE
) -> DataFrame:
    """Return the predicted congestion probability and actual label for each holdout reading."""
    labeled_df = congestion_risk.label_congestion(
        InputTables(spark, data_dir).one_load.staging
    )
    model = congestion_risk.train(
        labeled_df, cutoff, new_scratch_dir(spark, "congestion_risk")
    )
    return congestion_risk.with_risk(labeled_df.filter(~before(cutoff)), model)


def missing_speed_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_CUTOFF_DATE
) -> DataFrame:
    """Impute missing and held-out speeds from flow and occupancy."""
    return estimate_speeds(InputTables(spark, data_dir).one_load.staging, cutoff)


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by weekday traffic profile."""
    return profile_clusters.cluster_stations(
        InputTables(spark, data_dir).one_load.staging
    )


def coverage_adjusted_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily traffic index adjusted for day-to-day changes in station coverage."""
    return flow_index(InputTables(spark, data_dir).one_load.staging)
