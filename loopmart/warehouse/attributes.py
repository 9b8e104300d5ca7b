"""Date, hour and freeway dimension lookups for fact and rollup rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loopmart.functions.calendar import date_attributes, hour_attributes
from loopmart.functions.labels import freeway_label
from loopmart.schemas import ROAD_KEY


@dataclass(frozen=True)
class DimensionAttributes:
    """Looks up attributes in the stored dimension tables, including any manual edits.

    If a dimension is not provided, its attributes are derived from its seed rules without a join.
    """

    dates: DataFrame | None = None
    hours: DataFrame | None = None
    freeways: DataFrame | None = None

    def of_date(self, df: DataFrame, *col_names: str) -> DataFrame:
        """Add the given calendar attributes for ``posted_date_sk``."""
        if self.dates is None:
            return df.withColumns(date_attributes(*col_names))
        dates = self.dates.selectExpr("date_sk AS posted_date_sk", *col_names)
        return df.join(dates, "posted_date_sk")

    def of_hour(self, df: DataFrame, *col_names: str) -> DataFrame:
        """Add the given hour attributes for ``hour_sk``."""
        if self.hours is None:
            return df.withColumns(hour_attributes(*col_names))
        return df.join(self.hours.select("hour_sk", *col_names), "hour_sk")

    def of_road(self, df: DataFrame) -> DataFrame:
        """Add the ``freeway_label`` for each row's freeway and direction."""
        if self.freeways is None:
            return df.withColumn("freeway_label", freeway_label())
        labels = self.freeways.withColumnRenamed("freeway_number", "freeway")
        return df.join(labels.select(*ROAD_KEY, "freeway_label"), list(ROAD_KEY))


DEFAULT_ATTRIBUTES = DimensionAttributes()
