"""Warehouse tables derived directly from raw readings, without persisting a warehouse.

Both classes use a fixed number of shuffles regardless of the batch count. They serve reports and
audits from raw data, and provide the expected contents of a persisted warehouse.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopmart.functions.measures import STANDARD_DELAY, DelayModel
from loopmart.operators.clustering import repartition_unless_skewed
from loopmart.operators.latest import latest_per_key
from loopmart.operators.materialize import broadcast_if_small, checkpoint
from loopmart.operators.packing import compute_task_count
from loopmart.schemas import (
    LINEAGE,
    READING_KEY,
    ROAD_KEY,
    STAGED_READINGS,
    STATION_TRACKED_ATTRIBUTES,
)
from loopmart.warehouse.census import StationStats, collect_station_stats
from loopmart.warehouse.dates import STANDARD_CALENDAR, Calendar
from loopmart.warehouse.facts import derive_facts, roll_up
from loopmart.warehouse.staging import (
    latest_readings,
    latest_readings_by_date,
    latest_readings_per_batch,
)
from loopmart.warehouse.stations import (
    profiles_to_station_rows,
    station_profiles,
    tracked_attributes,
)


@dataclass(frozen=True)
class SingleLoad:
    """The tables produced by loading all raw readings into an empty warehouse as one batch."""

    raw: DataFrame
    cluster_by: str = "station_id"
    """The reading key column that the caller groups by downstream: station or timestamp."""

    @cached_property
    def staging(self) -> DataFrame:
        """Readings deduplicated by station and timestamp."""
        return latest_readings(repartition_unless_skewed(self.raw, self.cluster_by))

    @cached_property
    def stations(self) -> DataFrame:
        """The station dimension with one version per station, before inventory enrichment."""
        initial_versions = station_profiles(self.raw).selectExpr(
            "*", "1 AS version_no", "true AS is_current"
        )
        return profiles_to_station_rows(initial_versions)

    @property
    def roads(self) -> DataFrame:
        """The load's known freeway directions, ready to join to readings."""
        return self._census.roads

    @property
    def by_station(self) -> DataFrame:
        """The raw readings, repartitioned by station unless that key is skewed."""
        return repartition_unless_skewed(self.raw, "station_id", self._census.stations)

    @cached_property
    def facts(self) -> DataFrame:
        """Hourly facts for the readings on known roads."""
        is_clustered_by_station = self.cluster_by == "station_id"
        readings = (
            latest_readings(self.by_station)
            if is_clustered_by_station
            else self.staging
        )
        matched_readings = readings.join(self.roads, list(ROAD_KEY))
        return derive_facts(matched_readings.withColumn("version_no", F.lit(1)))

    @cached_property
    def daily(self) -> DataFrame:
        """The daily rollup of the facts."""
        return roll_up(self.facts)

    @cached_property
    def _census(self) -> StationStats:
        return collect_station_stats(self.raw)


@dataclass(frozen=True)
class BatchHistory:
    """The tables produced by loading raw readings incrementally, in batch ID order.

    Every window partition here contains at most one row per batch.
    """

    raw: DataFrame

    @cached_property
    def staging(self) -> DataFrame:
        """Readings deduplicated by station and timestamp, keeping the latest batch's record."""
        latest = latest_per_key(self.raw, READING_KEY, ["ingest_batch_id", *LINEAGE])
        return latest.select(*STAGED_READINGS)

    @cached_property
    def staging_by_date(self) -> DataFrame:
        """``staging`` plus ``sample_date``, clustered for a write by date in the same shuffle."""
        return latest_readings_by_date(self.raw, order=["ingest_batch_id", *LINEAGE])

    @cached_property
    def runs(self) -> DataFrame:
        """Each batch's load time, defined as its latest ingest timestamp."""
        return self.raw.groupBy("ingest_batch_id").agg(
            F.max("ingest_ts").alias("loaded_at")
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Each station's profile after the last batch."""
        batch_profiles = station_profiles(self.raw, "ingest_batch_id")
        return latest_per_key(
            batch_profiles, ["station_id"], ["last_sample", "ingest_batch_id"]
        )

    @cached_property
    def versions(self) -> DataFrame:
        """Every station version, effective from the ingest time of the batch that opened it."""
        version_window = Window.partitionBy("station_id").orderBy("version_no")
        return (
            self._station_batches.filter("opens_version")
            .join(
                self.runs.withColumnRenamed("loaded_at", "effective_from"),
                "ingest_batch_id",
            )
            .withColumn("effective_to", F.lead("effective_from").over(version_window))
            .selectExpr(
                "station_id",
                "version_no",
                *STATION_TRACKED_ATTRIBUTES,
                "ingest_batch_id AS opened_batch_id",
                "effective_from",
                "effective_to",
                "effective_to IS NULL AS is_current",
            )
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The versions as station dimension rows, before inventory enrichment."""
        return profiles_to_station_rows(self.versions)

    @cached_property
    def facts(self) -> DataFrame:
        """Per station version and timestamp, the first record whose road was known at load time."""
        return self.facts_of(self._deliveries)

    @cached_property
    def daily(self) -> DataFrame:
        """The daily rollup of the facts."""
        return roll_up(self.facts)

    def redelivered(self) -> tuple[DataFrame, DataFrame]:
        """Return the facts and staged readings for the few keys that appear in multiple batches.

        Both are co-partitioned by reading key, with a partition count based on their combined rows.
        Comparing them then avoids another shuffle, which Spark would size by compressed bytes.
        """
        batch_count = F.count("*").over(Window.partitionBy(*READING_KEY))
        duplicates = checkpoint(
            self._deliveries.withColumn("batches", batch_count).filter("batches > 1")
        )
        num_partitions = compute_task_count(
            self.raw.sparkSession, 2 * duplicates.count()
        )
        loadable_readings, batch_readings = (
            df.repartition(num_partitions, *READING_KEY)
            for df in (self._loadable(duplicates), duplicates)
        )
        facts = derive_facts(_deduplicate_per_version(loadable_readings, READING_KEY))
        return facts, latest_per_key(batch_readings, READING_KEY, ["ingest_batch_id"])

    def facts_of(
        self,
        batch_readings: DataFrame,
        model: DelayModel = STANDARD_DELAY,
        calendar: Calendar = STANDARD_CALENDAR,
        key_columns: Iterable[str] = READING_KEY,
    ) -> DataFrame:
        """Derive the facts for a set of hours from the readings each batch staged for them.

        ``key_columns`` may extend the reading key with the input's partitioning column.
        """
        deduplicated = _deduplicate_per_version(
            self._loadable(batch_readings), key_columns
        )
        return derive_facts(deduplicated, model, calendar)

    def _loadable(self, batch_readings: DataFrame) -> DataFrame:
        """Keep readings whose road was known as of their batch, and add the station version."""
        version_after_batch = self._station_batches.select(
            "station_id", "ingest_batch_id", "version_no"
        )
        roads = (
            self._station_batches.filter("opens_version")
            .groupBy(*ROAD_KEY)
            .agg(F.min("ingest_batch_id").alias("known_since"))
        )
        return (
            batch_readings.join(broadcast_if_small(roads), list(ROAD_KEY))
            .filter("known_since <= ingest_batch_id")
            .join(
                broadcast_if_small(version_after_batch),
                ["station_id", "ingest_batch_id"],
            )
            .drop("known_since")
        )

    @cached_property
    def _deliveries(self) -> DataFrame:
        return latest_readings_per_batch(
            repartition_unless_skewed(self.raw, "station_id")
        )

    @cached_property
    def _station_batches(self) -> DataFrame:
        """Each station's profile and version after every batch in which it appears."""
        batch_window = Window.partitionBy("station_id").orderBy("ingest_batch_id")
        latest_profile = F.max(
            F.struct("last_sample", "ingest_batch_id", *STATION_TRACKED_ATTRIBUTES)
        ).over(batch_window)
        tracked = tracked_attributes()
        return checkpoint(
            station_profiles(self.raw, "ingest_batch_id")
            .withColumn("newest", latest_profile)
            .select(
                "station_id",
                "ingest_batch_id",
                *[f"newest.{c}" for c in STATION_TRACKED_ATTRIBUTES],
            )
            .withColumn(
                "opens_version", ~tracked.eqNullSafe(F.lag(tracked).over(batch_window))
            )
            .withColumn(
                "version_no", F.count_if("opens_version").over(batch_window).cast("int")
            )
        )


def _deduplicate_per_version(
    readings: DataFrame, key_columns: Iterable[str]
) -> DataFrame:
    batch_window = Window.partitionBy(*key_columns).orderBy("ingest_batch_id")
    return (
        readings.withColumn("loaded_under", F.lag("version_no").over(batch_window))
        .filter("loaded_under IS DISTINCT FROM version_no")
        .drop("loaded_under")
    )
