"""Date dimension key lookups for readings."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopmart.functions.calendar import UNKNOWN_DATE_KEY, date_key, date_key_from_date
from loopmart.functions.clock import sample_date


@dataclass(frozen=True)
class Calendar:
    """Looks up keys in a stored date dimension, mapping missing dates to ``UNKNOWN_DATE_KEY``.

    If no dimension is provided, keys are derived from the standard seed rule without a join.
    """

    dates: DataFrame | None = None

    def with_key(self, readings: DataFrame) -> DataFrame:
        """Add the ``posted_date_sk`` for each reading's sample time."""
        readings = readings.withColumn("sample_date", sample_date())
        if self.dates is None:
            return readings.withColumn("posted_date_sk", date_key("sample_date"))
        # Safe to broadcast: the dimension has one narrow row per day, regardless of data volume.
        date_keys = self.dates.selectExpr(
            "full_date AS sample_date", "date_sk AS posted_date_sk"
        )
        return readings.join(F.broadcast(date_keys), "sample_date", "left").withColumn(
            "posted_date_sk", F.coalesce("posted_date_sk", F.lit(UNKNOWN_DATE_KEY))
        )

    def keys_of(self, days: Collection[date]) -> dict[date, int]:
        """Map each date to the date key that identifies its partition."""
        if self.dates is None:
            return {day: date_key_from_date(day) for day in days}
        keys_by_date = dict(self.dates.select("full_date", "date_sk").collect())
        return {day: keys_by_date.get(day, UNKNOWN_DATE_KEY) for day in days}


STANDARD_CALENDAR = Calendar()
