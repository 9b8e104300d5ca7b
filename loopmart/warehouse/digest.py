"""A summary of the raw readings used to plan a load, computed in one scan without sorting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.clock import MICROS_PER_HOUR, epoch_micros, sample_date
from loopmart.operators.materialize import checkpoint
from loopmart.schemas import ROAD_KEY


def compute_readings_digest(raw: DataFrame) -> DataFrame:
    """Return the latest raw reading and a ``readings`` count per station, date, file and location.

    The digest is computed eagerly and has no measures. It yields the same station profiles and
    counts by batch, date and station as the raw readings, from about 1/24 of the rows.
    """
    return checkpoint(aggregate_readings(raw, "ingest_batch_id"))


def aggregate_readings(raw: DataFrame, *group_columns: str, days: int = 1) -> DataFrame:
    """Lazily aggregate readings into digest rows, additionally grouped by ``group_columns``.

    Each row covers a period of ``days`` days, starting on its ``sample_date``.
    """
    period_micros = days * 24 * MICROS_PER_HOUR
    period_start = F.date_sub(sample_date(), F.pmod(F.unix_date(sample_date()), days))
    # Bits of a long left for the line number after the microsecond offset within the period.
    line_bits = 63 - period_micros.bit_length()
    line_number = F.col("file_row_number")
    low_bits = line_number.bitwiseAND(2**line_bits - 1)
    # Max of a packed integer uses hash aggregation, whereas max of a struct would require a sort.
    recency_key = (
        F.shiftleft(F.pmod(epoch_micros(), period_micros), line_bits) + low_bits
    )
    return (
        raw.withColumn("high_line", line_number - low_bits)
        .groupBy(
            "station_id",
            period_start.alias("sample_date"),
            *ROAD_KEY,
            "district",
            "lane_type",
            *group_columns,
            "ingest_ts",
            "file_name",
            "high_line",
        )
        .agg(
            F.count("*").alias("readings"),
            F.max("sample_datetime").alias("sample_datetime"),
            (F.col("high_line") + F.max(recency_key) % 2**line_bits).alias(
                "file_row_number"
            ),
        )
        .drop("high_line")
    )
