"""A seasonal baseline for a metric by station, hour of day and weekday or weekend."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopmart.functions.calendar import is_weekend
from loopmart.functions.clock import timestamp_ntz_literal
from loopmart.functions.vectors import vector_literal
from loopmart.sources.tables import SnapshotTable

# Traffic drifts over the years, so the weeks just before the cutoff get a higher weight.
RECENT_WINDOW = timedelta(days=90)
RECENT_WEIGHT = 3

# The network mean acts as a prior for each station, with the weight of this many older readings.
NETWORK_WEIGHT = 1

_N_SLOTS = 48
_CELL_SCHEMA = {
    "station_id": "bigint",
    "slot": "int",
    "total": "double",
    "weight": "bigint",
}


@dataclass(frozen=True)
class WeeklyPattern:
    """Weighted sums per station and time slot. Sparse estimates shrink toward the network mean."""

    cells: DataFrame
    default: float
    """The fallback value for a time slot with no observations from any station."""

    @classmethod
    def fit(
        cls, history: DataFrame, value: Column, cutoff: date, path: str, default: float
    ) -> Self:
        """Fit a baseline for ``value`` on readings before ``cutoff`` and save it to ``path``."""
        weight = F.when(before(cutoff - RECENT_WINDOW), 1).otherwise(RECENT_WEIGHT)
        cells = (
            history.filter(before(cutoff))
            .groupBy("station_id", _time_slot("sample_datetime").alias("slot"))
            .agg(
                F.sum(weight * value.cast("double")).alias("total"),
                F.sum(weight).alias("weight"),
            )
        )
        return cls(
            SnapshotTable(history.sparkSession, path, _CELL_SCHEMA).write(cells),
            default,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, default: float) -> Self:
        """Load a saved pattern from ``path``."""
        cells = SnapshotTable(spark, path, _CELL_SCHEMA).read_if_written()
        if cells is None:
            raise FileNotFoundError(f"no model has been trained into {path}")
        return cls(cells, default)

    def with_usual(
        self,
        df: DataFrame,
        output_col: str,
        timestamp_col: Column | str = "sample_datetime",
    ) -> DataFrame:
        """Add the baseline for each row's station at ``timestamp_col``. The value is never null."""
        total = F.zeroifnull("total") + NETWORK_WEIGHT * F.get(
            vector_literal(self._network), "slot"
        )
        weight = F.zeroifnull("weight") + NETWORK_WEIGHT
        return (
            df.withColumn("slot", _time_slot(timestamp_col))
            .join(self.cells, ["station_id", "slot"], "left")
            .select(*df.columns, (total / weight).alias(output_col))
        )

    @cached_property
    def _network(self) -> list[float]:
        means = dict(
            self.cells.groupBy("slot").agg(F.expr("sum(total) / sum(weight)")).collect()
        )
        return [means.get(slot, self.default) for slot in range(_N_SLOTS)]


def before(cutoff: date) -> Column:
    """Return a predicate for readings sampled before ``cutoff``, and so eligible for training."""
    return F.col("sample_datetime") < timestamp_ntz_literal(
        datetime.combine(cutoff, time.min)
    )


def _time_slot(timestamp_col: Column | str) -> Column:
    return F.hour(timestamp_col) + F.when(is_weekend(timestamp_col), 24).otherwise(0)
