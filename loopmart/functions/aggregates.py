"""Decimal sums and means whose results are independent of row order.

All aggregates ignore nulls and return null if there are no non-null values.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopmart.functions.fixed_point import from_unscaled, get_decimal_scale, to_unscaled

_LOW_BITS = 24


def total(value: Column | str, sql_type: str) -> Column:
    """Return the sum as the given decimal type, or null on overflow."""
    return F.sum(value).try_cast(sql_type)


def hourly_total(measure: str, sql_type: str, times: str | None = None) -> Column:
    """Compute a faster ``total`` for a per-reading measure with the same scale as the result.

    The high and low bits of the unscaled value are summed separately, so integer sums can cover
    hundreds of billions of readings without overflow. ``times`` optionally names a column with
    the number of identical readings each row represents.
    """
    unscaled = to_unscaled(F.col(measure), get_decimal_scale(sql_type))
    parts = F.shiftright(unscaled, _LOW_BITS), unscaled.bitwiseAND(2**_LOW_BITS - 1)
    high_sum, low_sum = (
        F.sum(part * F.col(times) if times else part) for part in parts
    )
    return from_unscaled(
        high_sum.cast("decimal(20,0)") * 2**_LOW_BITS + low_sum, sql_type
    )


def mean(value: Column | str, sql_type: str = "double") -> Column:
    """Return the unweighted mean, rounded once to the given type.

    Spark's ``avg`` adds only four decimal places to the input scale, too few for the reports.
    """
    return F.try_divide(F.sum(value), F.count(value)).try_cast(sql_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
