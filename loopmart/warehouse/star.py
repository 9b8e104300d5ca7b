"""Star schema view of a persisted warehouse, used by the reports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.schemas import LINEAGE, READING_KEY
from loopmart.warehouse.attributes import DimensionAttributes
from loopmart.warehouse.facts import KeyLookup, derive_facts
from loopmart.warehouse.staging import deduplicate_inventory_snapshots, latest_inventory
from loopmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class Scope:
    """A filter on an inclusive date range and a set of districts. ``None`` means no limit.

    On stored tables, dates use partition pruning and districts use statistics-based data skipping.
    """

    start: date | None = None
    end: date | None = None
    districts: Sequence[int] | None = None

    def of_facts(self, df: DataFrame) -> DataFrame:
        """Filter fact or rollup rows to this scope."""
        start_key, end_key = (
            day and int(f"{day:%Y%m%d}") for day in (self.start, self.end)
        )
        return self._in_districts(
            _filter_between(df, "posted_date_sk", start_key, end_key), "district_sk"
        )

    def of_readings(self, df: DataFrame) -> DataFrame:
        """Filter raw or staged readings to this scope."""
        return self._in_districts(
            _filter_between(df, "sample_date", self.start, self.end), "district"
        )

    def _in_districts(self, df: DataFrame, column: str) -> DataFrame:
        return (
            df
            if self.districts is None
            else df.filter(F.col(column).isin(*self.districts))
        )


@dataclass(frozen=True)
class Star:
    """Warehouse tables filtered to a scope. Each table's files are listed once, on first access."""

    warehouse: Warehouse
    scope: Scope = Scope()

    @cached_property
    def raw(self) -> DataFrame:
        """Raw readings, including duplicates, scoped by the district of their latest record."""
        raw = replace(self.scope, districts=None).of_readings(
            self.warehouse.raw_readings.read()
        )
        if self.scope.districts is None:
            return raw
        return raw.join(self.readings, list(READING_KEY), "left_semi").select(
            *raw.columns
        )

    @cached_property
    def readings(self) -> DataFrame:
        """The latest record for each reading."""
        return self.scope.of_readings(self.warehouse.staging.read())

    @cached_property
    def restated_facts(self) -> DataFrame:
        """Facts recomputed from the staged readings against the current dimensions.

        Unlike the stored facts, these reflect corrections and contain no duplicate station-hours.
        """
        keyed_readings = KeyLookup(
            self.stations, self.warehouse.freeways.read()
        ).resolve(self.readings)
        return derive_facts(
            keyed_readings, self.warehouse.delay_model, self.warehouse.calendar
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The hourly facts."""
        return self.scope.of_facts(self.warehouse.facts.read())

    @cached_property
    def daily(self) -> DataFrame:
        """The daily rollup."""
        return self.scope.of_facts(self.warehouse.daily.read())

    @cached_property
    def stations(self) -> DataFrame:
        """The station dimension, including historical versions."""
        return self.warehouse.stations.read()

    @cached_property
    def inventory(self) -> DataFrame:
        """The latest inventory row for each station."""
        return latest_inventory(self.warehouse.raw_inventory.read(), tie_break=LINEAGE)

    @cached_property
    def editions(self) -> DataFrame:
        """One inventory row per station and snapshot."""
        return deduplicate_inventory_snapshots(
            self.warehouse.raw_inventory.read(), tie_break=LINEAGE
        )

    @cached_property
    def districts(self) -> DataFrame:
        """The district dimension."""
        return self.warehouse.districts.read()

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday dimension."""
        return self.warehouse.holidays.read()

    @cached_property
    def attributes(self) -> DimensionAttributes:
        """Attributes from whichever of the date, hour and freeway dimensions have been written."""
        tables = (self.warehouse.dates, self.warehouse.hours, self.warehouse.freeways)
        return DimensionAttributes(*[table.read_if_written() for table in tables])


def _filter_between(
    df: DataFrame, column: str, lower_bound: object, upper_bound: object
) -> DataFrame:
    if lower_bound is not None:
        df = df.filter(F.col(column) >= lower_bound)
    return df if upper_bound is None else df.filter(F.col(column) <= upper_bound)
