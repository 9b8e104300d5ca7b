"""Streaming jobs that replay all of raw staging in several batches, restarting after each."""

from pyspark.sql import DataFrame, SparkSession

from loopmart.operators.materialize import new_scratch_dir
from loopmart.queries.inputs import InputTables
from loopmart.streaming.alerts import AlertStream
from loopmart.streaming.day_totals import DayTotalsStream
from loopmart.streaming.drain import StreamJob
from loopmart.streaming.replay import replay
from loopmart.streaming.road_windows import RoadWindowStream
from loopmart.streaming.staging import StagingStream
from loopmart.streaming.status_board import StatusBoardStream


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings with the number of times each was received."""
    return _replay_and_read(
        spark, data_dir, StagingStream(spark, new_scratch_dir(spark, "staging"))
    )


def stream_late_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station-day totals that include late-arriving readings and ignore corrections."""
    job = DayTotalsStream(spark, new_scratch_dir(spark, "day_totals"))
    return _replay_and_read(spark, data_dir, job, newest_first=False)


def stream_corridor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting and congested stations per freeway direction in three-hour sliding windows."""
    return _replay_and_read(
        spark, data_dir, RoadWindowStream(spark, new_scratch_dir(spark, "windows"))
    )


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per sustained congestion episode at a mainline station."""
    return _replay_and_read(
        spark, data_dir, AlertStream(spark, new_scratch_dir(spark, "alerts"))
    )


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and district, flagging those that stopped reporting."""
    districts_df = InputTables(spark, data_dir)["districts"]
    job = StatusBoardStream(spark, new_scratch_dir(spark, "status_board"), districts_df)
    return _replay_and_read(spark, data_dir, job)


def _replay_and_read(
    spark: SparkSession, data_dir: str, job: StreamJob, newest_first: bool = True
) -> DataFrame:
    raw_df = InputTables(spark, data_dir)["raw_readings"]
    replay(raw_df, new_scratch_dir(spark, "inbox"), job, newest_first=newest_first)
    return job.read()
