"""Display names shared by the dimensions and the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def freeway_label(
    freeway_col: str = "freeway", direction_col: str = "direction_of_travel"
) -> Column:
    """Build a freeway label such as ``SR-5 N``."""
    return F.concat(F.lit("SR-"), freeway_col, F.lit(" "), direction_col)


def default_station_name(station_id_col: str = "station_id") -> Column:
    """Build the fallback name for a station that has no name in the inventory."""
    return F.concat(F.lit("Station "), station_id_col)


def time_class(is_daylight_col: str) -> Column:
    """Map a daylight flag to ``DAYLIGHT`` or ``NIGHT``."""
    return F.when(F.col(is_daylight_col), "DAYLIGHT").otherwise("NIGHT")
