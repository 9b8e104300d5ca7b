"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Detectors report local time, including the 02:00 hour skipped by daylight saving time. Spark's
``date_trunc``, ``unix_timestamp`` and Python ``datetime`` literals all use the session time zone
and would shift those readings, so the library uses these functions instead.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal without a time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat(sep=' ')}'"
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates."""
    # A JSON string needs only one Py4J call, and PySpark has no date literal before year 1000.
    date_strings = F.from_json(
        F.lit(json.dumps(sorted(map(str, dates)))), "array<string>"
    )
    return date_strings.cast("array<date>")


def to_utc_timestamp_ntz(time_col: str) -> Column:
    """Convert an instant, such as a file modification time, to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({time_col}), {_EPOCH})")


def sample_date(time_col: str = "sample_datetime") -> Column:
    """Return the date on which a reading was sampled."""
    return F.expr(f"CAST({time_col} AS DATE)")


def is_sampled_on(dates: Iterable[date], time_col: str = "sample_datetime") -> Column:
    """Check whether a reading was sampled on any of the given dates."""
    return F.array_contains(date_array(dates), sample_date(time_col))


def epoch_micros(time_col: str = "sample_datetime") -> Column:
    """Return microseconds since the epoch, treating every day as 24 hours."""
    # Casting an interval truncates to seconds, so scale the fraction to microseconds separately.
    elapsed = F.expr(f"{time_col} - {_EPOCH}")
    seconds = elapsed.cast("bigint")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("bigint")


def epoch_hour_to_timestamp(epoch_hour: str) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return F.expr(f"timestampadd(HOUR, {epoch_hour}, {_EPOCH})")


def hour_bitmask_agg(time_col: str = "sample_datetime") -> Column:
    """Aggregate the observed hours of the day into an integer bitmask (bits 0 to 23)."""
    return F.expr(f"bit_or(shiftleft(1, hour({time_col})))")
