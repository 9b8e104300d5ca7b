"""Streaming upserts of out-of-order readings into a deduplicated staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import sample_date
from loopmart.operators.packing import merge_by_date
from loopmart.schemas import (
    BATCH_KEY,
    LINEAGE,
    RAW_READINGS,
    READING_KEY,
    READING_VALUES,
    STAGED_READINGS,
)
from loopmart.streaming.drain import StreamJob
from loopmart.warehouse.store import DISTRICT_STATION_SORT_KEY

_STAGING_SCHEMA = RAW_READINGS | {"copies": "bigint", "last_delivery": "bigint"}


class StagingStream(StreamJob):
    """Deduplicates readings, keeping the most recently ingested record and counting all copies."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = self._table(
            "readings", _STAGING_SCHEMA, DISTRICT_STATION_SORT_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Rows store its ID, so a replay does not double-count them."""
        incoming = batch_df.withColumns(
            {"sample_date": sample_date(), "copies": F.lit(1)}
        )
        latest_record = F.max(F.struct(*LINEAGE, *BATCH_KEY, *READING_VALUES)).alias(
            "newest"
        )
        is_replay = F.max("last_delivery") >= batch_id
        copy_count = (
            F.when(is_replay, F.max("copies"))
            .otherwise(F.sum("copies"))
            .alias("copies")
        )
        merged = merge_by_date(
            self._readings,
            incoming,
            list(READING_KEY),
            lambda df, keys: df.groupBy(*keys, "sample_date").agg(
                latest_record, copy_count
            ),
        )
        batch_id_col = F.lit(batch_id).cast("bigint").alias("last_delivery")
        self._readings.replace_partitions(
            merged.select("*", "newest.*", batch_id_col), arranged=True
        )

    def read(self) -> DataFrame:
        """Return one row per station and timestamp, with the number of ``copies`` received."""
        return self._readings.read().select(*STAGED_READINGS, "copies")
