"""Daily station totals that include late-arriving readings and ignore corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.aggregates import total
from loopmart.functions.clock import sample_date
from loopmart.functions.measures import Measures
from loopmart.operators.latest import first_per_key
from loopmart.schemas import BATCH_KEY, FACT_VALUES, LINEAGE, READING_KEY, SAMPLE_DATE
from loopmart.streaming.drain import StreamJob, collect_sample_dates

_MEASURE_COLUMNS = ("total_flow_veh", "avg_speed_mph")
_COUNTED_HOURS_SCHEMA = {
    **READING_KEY,
    **BATCH_KEY,
    **{name: FACT_VALUES[name] for name in (*_MEASURE_COLUMNS, "delay_veh_hours")},
}
_TOTALS_SCHEMA = {
    "station_id": "bigint",
    **SAMPLE_DATE,
    "hours_observed": "bigint",
    "total_flow_veh": "decimal(22,2)",
    "peak_hour_speed_mph": "decimal(6,2)",
    "total_delay_veh_hours": "decimal(24,3)",
    "first_batch_id": "string",
    "last_batch_id": "string",
    "late_hours": "bigint",
}


class DayTotalsStream(StreamJob):
    """Aggregates daily totals from the first ingest batch to report each station and timestamp.

    Micro-batches must contain whole ingest batches and arrive in ``ingest_batch_id`` order.
    """

    columns = (
        *BATCH_KEY,
        *LINEAGE,
        *READING_KEY,
        *_MEASURE_COLUMNS,
        "station_length_mi",
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = self._table(
            "counted_hours", _COUNTED_HOURS_SCHEMA, ["station_id"]
        )
        self._totals = self._table("totals", _TOTALS_SCHEMA, ["station_id"])

    def apply(self, raw_df: DataFrame, micro_batch_id: int) -> None:
        """Deduplicate a micro-batch, append its new readings and recompute totals for its dates."""
        incoming_df = raw_df.withColumn("sample_date", sample_date())
        dates = collect_sample_dates(incoming_df)
        precedence = ["ingest_batch_id", *[F.desc(name) for name in LINEAGE]]
        self._hours.append(
            first_per_key(incoming_df, READING_KEY, precedence)
            .join(self._hours.read_partitions(dates), list(READING_KEY), "left_anti")
            .withColumn("delay_veh_hours", Measures().delay_vehicle_hours())
        )
        self._totals.replace_partitions(
            _compute_daily_totals(self._hours.read_partitions(dates))
        )

    def read(self) -> DataFrame:
        """Return one row per station-day. ``late_hours`` counts hours ingested after its first batch."""
        return self._totals.read().select(*_TOTALS_SCHEMA)


def _compute_daily_totals(hourly_df: DataFrame) -> DataFrame:
    return (
        hourly_df.groupBy("station_id", "sample_date", "ingest_batch_id")
        .agg(
            F.count("*").alias("hours"),
            F.sum("total_flow_veh").alias("flow"),
            F.min("avg_speed_mph").alias("speed"),
            F.sum("delay_veh_hours").alias("delay"),
        )
        .groupBy("station_id", "sample_date")
        .agg(
            F.sum("hours").alias("hours_observed"),
            total("flow", _TOTALS_SCHEMA["total_flow_veh"]).alias("total_flow_veh"),
            F.min("speed").alias("peak_hour_speed_mph"),
            total("delay", _TOTALS_SCHEMA["total_delay_veh_hours"]).alias(
                "total_delay_veh_hours"
            ),
            F.min("ingest_batch_id").alias("first_batch_id"),
            F.max("ingest_batch_id").alias("last_batch_id"),
            F.expr("sum(hours) - min_by(hours, ingest_batch_id) AS late_hours"),
        )
    )
