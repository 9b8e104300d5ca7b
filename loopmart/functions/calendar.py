"""Date keys and attributes of the date and hour dimensions.

Every attribute is derived from its key. These expressions seed the stored dimensions and let
analyses compute the attributes without a join.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2030, 12, 31)
UNKNOWN_DATE_KEY = 19000101

# Inclusive hour range for each period of the day. All remaining hours are OVERNIGHT.
DAY_PERIODS = {
    "AM_PEAK": (6, 8),
    "MIDDAY": (9, 14),
    "PM_PEAK": (15, 18),
    "EVENING": (19, 21),
}
DAYLIGHT_HOURS = (6, 19)


def in_calendar(time_col: str) -> Column:
    """Check whether a timestamp falls within the calendar's date range."""
    return F.expr(
        f"CAST({time_col} AS DATE) BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'"
    )


def date_to_int(time_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.expr(
        f"year({time_col}) * 10000 + month({time_col}) * 100 + day({time_col})"
    )


def date_key(time_col: str) -> Column:
    """Return the yyyyMMdd date key, or ``UNKNOWN_DATE_KEY`` outside the default calendar range."""
    return F.when(in_calendar(time_col), date_to_int(time_col)).otherwise(
        UNKNOWN_DATE_KEY
    )


def date_key_from_date(day: date) -> int:
    """Return the ``date_key`` of a Python date, which identifies its partition."""
    return (
        int(f"{day:%Y%m%d}")
        if CALENDAR_START <= day <= CALENDAR_END
        else UNKNOWN_DATE_KEY
    )


def date_attributes(*names: str, key: str = "posted_date_sk") -> dict[str, Column]:
    """Derive the requested calendar attributes from a date key, for use in ``withColumns``."""
    date_sql = f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)"
    # The unknown date is a Monday in week 1, so only its month and day names need special cases.
    expressions = {
        "full_date": date_sql,
        "year": f"CAST({key} DIV 10000 AS INT)",
        "quarter": f"quarter({date_sql})",
        "month": f"CAST({key} DIV 100 % 100 AS INT)",
        "month_name": f"IF({key} = {UNKNOWN_DATE_KEY}, 'Unknown', monthname({date_sql}))",
        "day_of_month": f"{key} % 100",
        "day_of_week": f"dayofweek({date_sql}) - 1",
        "day_name": f"IF({key} = {UNKNOWN_DATE_KEY}, 'Unknown', dayname({date_sql}))",
        "week_of_year": f"weekofyear({date_sql})",
        "is_weekend": f"weekday({date_sql}) >= 5",
    }
    return {name: F.expr(expressions[name]) for name in names}


def is_weekend(time_col: Column | str = "sample_datetime") -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(time_col) >= 5


def hour_attributes(*names: str, hour: str = "hour_sk") -> dict[str, Column]:
    """Derive the requested hour-of-day attributes, for use in ``withColumns``."""
    when_clauses = " ".join(
        f"WHEN {_hour_between_sql(hour, bounds)} THEN '{period}'"
        for period, bounds in DAY_PERIODS.items()
    )
    period = f"CASE {when_clauses} ELSE 'OVERNIGHT' END"
    expressions = {
        "hour_label": f"concat(lpad({hour}, 2, '0'), ':00')",
        "peak_period": period,
        "is_peak": f"{period} IN ('AM_PEAK', 'PM_PEAK')",
        "is_daylight_approx": _hour_between_sql(hour, DAYLIGHT_HOURS),
    }
    return {name: F.expr(expressions[name]) for name in names}


def _hour_between_sql(hour: str, bounds: tuple[int, int]) -> str:
    return f"{hour} BETWEEN {bounds[0]} AND {bounds[1]}"
