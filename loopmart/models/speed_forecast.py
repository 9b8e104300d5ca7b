"""Forecast each mainline station's speed one hour ahead.

A linear regression predicts the change in speed from the baseline change for that hour and the
previous hour's deviation from its baseline.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.measures import STANDARD_DELAY, is_mainline_with_speed
from loopmart.models.weekly_pattern import WeeklyPattern, before
from loopmart.operators.latest import latest_per_key
from loopmart.operators.materialize import cached, checkpoint
from loopmart.schemas import READING_KEY

MIN_FORECAST_MPH = 1

# Deviations from the baseline up to this size are mostly noise and decay faster than large ones.
NOISE_MPH = 5

_DEFAULT_SPEED = float(STANDARD_DELAY.free_flow_mph)
_FEATURES = ("usual_change", "excess", "small_excess", "excess_at_rush_hour")


def get_mainline_speeds(readings: DataFrame) -> DataFrame:
    """Select and checkpoint mainline speeds so that ``train`` and ``forecast`` can reuse them."""
    valid_readings = readings.filter(is_mainline_with_speed())
    return checkpoint(valid_readings.select(*READING_KEY, "avg_speed_mph"))


def train(speeds: DataFrame, cutoff: date, path: str) -> None:
    """Train on speeds before ``cutoff`` and save the model to a new directory at ``path``."""
    history = speeds.filter(before(cutoff))
    speed = F.col("avg_speed_mph")
    pattern = WeeklyPattern.fit(history, speed, cutoff, f"{path}/usual", _DEFAULT_SPEED)
    examples = _with_features(_join_previous_hour(history), pattern).selectExpr(
        *_FEATURES, "DOUBLE(actual_speed_mph - previous_speed_mph) AS change"
    )
    # Add an all-zero row so that an empty history fits a "no change" model instead of failing.
    zero_row = speeds.sparkSession.range(1).select(
        *[F.lit(0.0) for _ in examples.columns]
    )
    with cached(
        _assemble_features(examples.union(zero_row)).select("features", "change")
    ) as training:
        LinearRegression(labelCol="change", regParam=1e-4).fit(training).save(
            f"{path}/regression"
        )


def forecast(speeds: DataFrame, start_date: date, path: str) -> DataFrame:
    """Apply the saved model to readings from ``start_date`` on that have a previous-hour speed."""
    targets = _join_previous_hour(speeds).filter(~before(start_date))
    return _predict(
        targets.select(*READING_KEY, "actual_speed_mph", "previous_speed_mph"), path
    )


def forecast_next_hour(speeds: DataFrame, path: str) -> DataFrame:
    """Use the saved model to forecast the hour after each station's latest speed reading."""
    latest_speeds = latest_per_key(speeds, ["station_id"], ["sample_datetime"])
    return _predict(_shift_forward_one_hour(latest_speeds), path)


def _predict(targets: DataFrame, path: str) -> DataFrame:
    pattern = WeeklyPattern.load(targets.sparkSession, f"{path}/usual", _DEFAULT_SPEED)
    regression = LinearRegressionModel.load(f"{path}/regression")
    predicted_speed = F.col("previous_speed_mph") + F.col("prediction")
    return regression.transform(
        _assemble_features(_with_features(targets, pattern))
    ).select(
        *targets.columns,
        F.greatest(predicted_speed, F.lit(MIN_FORECAST_MPH)).alias(
            "predicted_speed_mph"
        ),
    )


def _join_previous_hour(speeds: DataFrame) -> DataFrame:
    actual_speeds = speeds.withColumnRenamed("avg_speed_mph", "actual_speed_mph")
    return actual_speeds.join(_shift_forward_one_hour(speeds), list(READING_KEY))


def _shift_forward_one_hour(speeds: DataFrame) -> DataFrame:
    return speeds.selectExpr(
        "station_id",
        "sample_datetime + INTERVAL 1 HOUR AS sample_datetime",
        "avg_speed_mph AS previous_speed_mph",
    )


def _with_features(df: DataFrame, pattern: WeeklyPattern) -> DataFrame:
    previous_hour = F.expr("sample_datetime - INTERVAL 1 HOUR")
    df = pattern.with_usual(
        pattern.with_usual(df, "usual_now"), "usual_before", previous_hour
    )
    baseline = F.col("usual_now")
    previous_baseline = F.col("usual_before")
    deviation = F.col("previous_speed_mph") - previous_baseline
    return df.withColumns(
        {
            "usual_change": baseline - previous_baseline,
            "excess": deviation,
            "small_excess": F.greatest(
                F.least(deviation, F.lit(NOISE_MPH)), F.lit(-NOISE_MPH)
            ),
            "excess_at_rush_hour": deviation * (1 - baseline / _DEFAULT_SPEED),
        }
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        df
    )
