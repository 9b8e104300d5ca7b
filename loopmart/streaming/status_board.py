"""Streaming status board with the latest reading for each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.operators.merge import upsert
from loopmart.schemas import LINEAGE, READING_KEY, READING_VALUES
from loopmart.sources.tables import SnapshotTable
from loopmart.streaming.drain import StreamJob

SILENT_AFTER_HOURS = 24

_STATUS_FIELDS = {
    name: READING_VALUES[name]
    for name in ("district", "total_flow_veh", "avg_speed_mph")
}
_BOARD_SCHEMA = {
    "station_id": "bigint",
    "first_sample": "timestamp_ntz",
    "last_sample": "timestamp_ntz",
    **_STATUS_FIELDS,
}


class StatusBoardStream(StreamJob):
    """Keeps one row per station in Spark's state store and publishes updated rows."""

    columns = (*LINEAGE, *READING_KEY, *_STATUS_FIELDS)

    def __init__(self, spark: SparkSession, folder: str, districts: DataFrame):
        super().__init__(spark, folder)
        self._board = SnapshotTable(spark, f"{folder}/board", _BOARD_SCHEMA)
        self._districts = districts

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the earliest sample time and the latest reading for each station.

        Readings timestamped after their ingestion are dropped. They come from a faulty clock and
        could otherwise remain the latest record for years.
        """
        latest_record = F.max_by(
            F.struct(*_STATUS_FIELDS), F.struct("sample_datetime", *LINEAGE)
        )
        return (
            stream.filter("sample_datetime <= ingest_ts")
            .groupBy("station_id")
            .agg(
                F.min("sample_datetime").alias("first_sample"),
                F.max("sample_datetime").alias("last_sample"),
                latest_record.alias("newest"),
            )
            .select("station_id", "first_sample", "last_sample", "newest.*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the stations updated in one micro-batch into the status board."""
        self._board.write(upsert(self._board.read(), batch_df, ["station_id"]))

    def read(self) -> DataFrame:
        """Return the status board with district names.

        ``is_silent`` flags stations that lag more than a day behind the latest sample overall.
        """
        board = self._board.read()
        max_sample_time = board.select(F.max("last_sample")).scalar()
        staleness_cutoff = max_sample_time - F.make_dt_interval(
            hours=F.lit(SILENT_AFTER_HOURS)
        )
        return board.join(
            self._districts, F.expr("district = district_sk"), "left"
        ).select(
            "station_id",
            "first_sample",
            "last_sample",
            "district",
            "district_name",
            "total_flow_veh",
            "avg_speed_mph",
            (F.col("last_sample") < staleness_cutoff).alias("is_silent"),
        )
