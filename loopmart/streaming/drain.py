"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.clock import date_array
from loopmart.schemas import RAW_READINGS, SAMPLE_DATE, Schema, to_ddl
from loopmart.sources.folders import escape_glob
from loopmart.sources.tables import PartitionedTable


def read_raw_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw readings from the Parquet files that arrive in a directory."""
    return spark.readStream.schema(to_ddl(RAW_READINGS)).parquet(
        escape_glob(source_dir)
    )


def drain(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all new or updated rows to ``process_batch`` with their micro-batch ID, then stop.

    If ``process_batch`` fails, the next call retries the same rows with the same ID.
    """
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )


class StreamJob(ABC):
    """A streaming job over raw readings that stores its checkpoint and tables in one directory."""

    columns: Sequence[str] = tuple(RAW_READINGS)
    """The columns to read. Spark cannot prune source columns from inside ``foreachBatch``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: list[PartitionedTable] = []

    def consume(self, stream_df: DataFrame) -> None:
        """Process the raw readings that have arrived since the last call."""
        for table in self._tables:
            table.recover()
        drain(
            self.transform(stream_df.select(*self.columns)),
            f"{self._folder}/progress",
            self.apply,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Overrides may use Spark's state store."""
        return stream_df

    @abstractmethod
    def apply(self, df: DataFrame, micro_batch_id: int, /) -> None:
        """Write the changes from one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def _table(
        self, name: str, schema: Schema, sort_by: Sequence[str]
    ) -> PartitionedTable:
        path = f"{self._folder}/{name}"
        table = PartitionedTable(
            self._spark, path, schema | SAMPLE_DATE, ["sample_date"], sort_by
        )
        self._tables.append(table)
        return table


def collect_sample_dates(df: DataFrame) -> set[date]:
    """Collect the distinct ``sample_date`` values, which identify the affected partitions."""
    return {row.sample_date for row in df.select("sample_date").distinct().collect()}


def shift_dates(dates: Iterable[date], *offsets: int) -> set[date]:
    """Return every date shifted by each of the offsets, in days."""
    ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
    # A faulty clock may report date.min or date.max, so drop out-of-range results.
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def range_contains_any_date(
    start_date: Column, end_date: Column, dates: Iterable[date]
) -> Column:
    """Return whether any of the dates falls between ``start_date`` and ``end_date``, inclusive."""
    return F.arrays_overlap(F.sequence(start_date, end_date), date_array(dates))
