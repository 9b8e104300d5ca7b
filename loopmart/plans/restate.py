"""Maintain station-day totals that reflect corrections, along with their change feed."""

from pyspark.sql import DataFrame, SparkSession

from loopmart.functions.clock import sample_date
from loopmart.functions.measures import STANDARD_DELAY, DelayModel
from loopmart.operators.materialize import checkpoint
from loopmart.plans.batch import Batch, upsert_readings
from loopmart.quality.batches import (
    diff_daily_totals,
    compute_daily_totals,
    compute_restatements,
)
from loopmart.schemas import BATCH_KEY, READING_KEY, READING_VALUES, SAMPLE_DATE
from loopmart.sources.tables import PartitionedTable
from loopmart.warehouse.derived import BatchHistory

_STATION_DAY_KEY = {"station_id": "bigint"} | SAMPLE_DATE
_METRIC_FIELDS = {"hours": "bigint", "flow": "decimal(22,2)", "delay": "decimal(24,3)"}
_MEASURE_COLUMNS = ("total_flow_veh", "avg_speed_mph", "station_length_mi")
_READINGS_SCHEMA = (
    READING_KEY
    | {name: READING_VALUES[name] for name in _MEASURE_COLUMNS}
    | SAMPLE_DATE
)
TOTALS_SCHEMA = _STATION_DAY_KEY | _METRIC_FIELDS
CHANGES_SCHEMA = {
    **BATCH_KEY,
    **_STATION_DAY_KEY,
    "change_type": "string",
    **{
        f"{state}_{name}": _METRIC_FIELDS[name]
        for name in _METRIC_FIELDS
        for state in ("old", "new")
    },
}


class RestatementFeed:
    """Restated ``totals`` partitioned by date, and a per-batch ``changes`` feed for consumers."""

    def __init__(
        self, spark: SparkSession, folder: str, model: DelayModel = STANDARD_DELAY
    ):
        self._model = model
        self._readings = PartitionedTable(
            spark,
            f"{folder}/readings",
            _READINGS_SCHEMA,
            ["sample_date"],
            list(READING_KEY),
        )
        self.totals = PartitionedTable(
            spark, f"{folder}/totals", TOTALS_SCHEMA, ["sample_date"], ["station_id"]
        )
        self.changes = PartitionedTable(
            spark,
            f"{folder}/changes",
            CHANGES_SCHEMA,
            ["ingest_batch_id"],
            list(_STATION_DAY_KEY),
        )

    def apply(self, batch: Batch) -> None:
        """Apply the next batch incrementally, reading and writing only its dates.

        An immediate retry is idempotent, whether or not the previous attempt crashed.
        """
        self._recover()
        upsert_readings(self._readings, batch)
        readings_df = self._readings.read_partitions(batch.sample_dates)
        old_totals_df = self.totals.read_partitions(batch.sample_dates)
        new_totals_df = checkpoint(compute_daily_totals(readings_df, self._model))
        # Write the totals last: until they are replaced, a retry computes the same changes.
        self.changes.replace_partitions(
            diff_daily_totals(old_totals_df, new_totals_df, batch.batch_id),
            arranged=True,
        )
        self.totals.replace_partitions(new_totals_df)

    def rebuild(self, raw: DataFrame) -> None:
        """Rebuild the tables from all batches in raw staging at once."""
        self._recover()
        staged_df = BatchHistory(raw).staging.withColumn("sample_date", sample_date())
        self._readings.replace_partitions(staged_df)
        self.changes.replace_partitions(compute_restatements(raw, self._model))
        self.totals.replace_partitions(
            compute_daily_totals(self._readings.read(), self._model)
        )

    def _recover(self) -> None:
        for table in (self._readings, self.changes, self.totals):
            table.recover()
