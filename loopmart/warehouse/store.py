"""Storage locations and physical layout of the warehouse tables."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import SparkSession

from loopmart import schemas
from loopmart.functions.measures import STANDARD_DELAY, DelayModel
from loopmart.sources import folders
from loopmart.sources.tables import PartitionedTable, SnapshotTable
from loopmart.warehouse.dates import Calendar

DISTRICT_STATION_SORT_KEY = ("district", *schemas.READING_KEY)


@dataclass(frozen=True)
class BatchLog:
    """Tracks started and finished batches using empty marker files."""

    spark: SparkSession
    path: str

    def start(self, batch_id: str) -> bool:
        """Mark a batch started and return whether it is resuming. Fail if another is unfinished."""
        unfinished_ids = self.unfinished()
        blocking_ids = [other_id for other_id in unfinished_ids if other_id != batch_id]
        if blocking_ids:
            raise RuntimeError(
                f"batch {blocking_ids[0]} has not finished: run it again first"
            )
        folders.touch(self.spark, f"{self.path}/started/{batch_id}")
        return batch_id in unfinished_ids

    def finish(self, batch_id: str) -> None:
        """Mark a batch finished, meaning that all of its steps are persisted."""
        folders.touch(self.spark, f"{self.path}/finished/{batch_id}")

    def is_finished(self, batch_id: str) -> bool:
        """Return whether a batch ran to completion."""
        return folders.exists(self.spark, f"{self.path}/finished/{batch_id}")

    def unfinished(self) -> list[str]:
        """Return the IDs of batches that started but did not finish."""
        started = folders.list_child_names(self.spark, f"{self.path}/started")
        finished = folders.list_child_names(self.spark, f"{self.path}/finished")
        return sorted(set(started) - set(finished))


class Warehouse:
    """The Parquet tables under one root directory. A table that was never written reads as empty.

    The first facts written fix the delay model. Opening with another model raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, root: str, delay_model: DelayModel | None = None
    ):
        self.spark = spark
        self.root = root
        recorded_model = self._recorded_delay_model()
        if recorded_model and delay_model and recorded_model != delay_model:
            raise ValueError(
                f"the facts of {root} follow {recorded_model}: rebuild them to change that"
            )
        self.delay_model = recorded_model or delay_model or STANDARD_DELAY
        self.batches = BatchLog(spark, f"{root}/batches")
        self.tables: dict[str, PartitionedTable | SnapshotTable] = {}

        self.load_history = self._partitioned(
            "load_history",
            schemas.LOAD_HISTORY | schemas.BATCH_KEY,
            ["ingest_batch_id"],
        )
        self.quarantine = self._partitioned(
            "quarantine", schemas.QUARANTINE, ["ingest_batch_id", "kind"]
        )
        self.raw_readings = self._partitioned(
            "raw_readings",
            schemas.RAW_READINGS | schemas.SAMPLE_DATE,
            ["ingest_batch_id", "sample_date"],
            DISTRICT_STATION_SORT_KEY,
        )
        self.raw_inventory = self._partitioned(
            "raw_inventory",
            schemas.RAW_INVENTORY | schemas.LINEAGE,
            ["ingest_batch_id"],
        )
        self.staging = self._partitioned(
            "staging",
            schemas.STAGED_READINGS | schemas.SAMPLE_DATE,
            ["sample_date"],
            DISTRICT_STATION_SORT_KEY,
        )
        self.withdrawn_readings = self._partitioned(
            "withdrawn_readings", schemas.RAW_READINGS, ["ingest_batch_id"]
        )
        self.lost_readings = self._partitioned(
            "lost_readings", schemas.DROPPED_READINGS, ["sample_date"]
        )

        self.profiles = self._snapshots("station_profiles", schemas.STATION_PROFILES)
        self.stations = self._snapshots("stations", schemas.VERSIONED_STATIONS)
        self.freeways = self._snapshots("freeways", schemas.FREEWAYS)
        self.dates = self._snapshots("dates", schemas.DATES)
        self.hours = self._snapshots("hours", schemas.HOURS)
        self.districts = self._snapshots("districts", schemas.DISTRICTS)
        self.holidays = self._snapshots("holidays", schemas.HOLIDAYS)

        self.facts = self._partitioned(
            "hourly_facts",
            schemas.FACTS,
            ["posted_date_sk"],
            ["district_sk", *schemas.READING_KEY],
        )
        self.daily = self._partitioned(
            "daily_rollup",
            schemas.DAILY_ROLLUP,
            ["posted_date_sk"],
            ["district_sk", "station_id"],
        )

    @property
    def calendar(self) -> Calendar:
        """The calendar that assigns date keys, based on the currently stored date dimension."""
        return Calendar(self.dates.read_if_written())

    def recover(self) -> None:
        """Complete partition swaps interrupted by a crash. Every write job calls this first."""
        for table in self.tables.values():
            if isinstance(table, PartitionedTable):
                table.recover()

    def record_delay_model(self) -> None:
        """Persist the delay model in a marker file name, read back when the warehouse is opened."""
        marker_name = "_".join(map(str, astuple(self.delay_model)))
        folders.touch(self.spark, f"{self.root}/delay_model/{marker_name}")

    def _recorded_delay_model(self) -> DelayModel | None:
        markers = folders.list_child_names(
            self.spark, f"{self.root}/delay_model", "[0-9]*"
        )
        return DelayModel(*map(Decimal, markers[0].split("_"))) if markers else None

    def _partitioned(
        self,
        name: str,
        schema: schemas.Schema,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> PartitionedTable:
        path = f"{self.root}/{name}"
        non_null_column = "station_id" if "station_id" in schema else None
        table = PartitionedTable(
            self.spark, path, schema, partition_by, sort_by, non_null_column
        )
        self.tables[name] = table
        return table

    def _snapshots(self, name: str, schema: schemas.Schema) -> SnapshotTable:
        table = SnapshotTable(self.spark, f"{self.root}/{name}", schema)
        self.tables[name] = table
        return table
