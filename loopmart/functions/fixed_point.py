"""Exact fixed-point decimal arithmetic on unscaled integers.

Spark multiplies, divides and sums high-precision decimals as ``BigDecimal`` objects. Applied to
every reading, this is several times more expensive than 64-bit integer arithmetic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_decimal_scale(sql_type: str) -> int:
    """Return the scale of a decimal type such as ``decimal(12,3)``."""
    return int(sql_type.rstrip(")").rpartition(",")[2])


def to_unscaled(value: Column, scale: int) -> Column:
    """Convert a decimal of at most 15 digits (double precision) to its unscaled integer."""
    return F.rint(value.cast("double") * 10**scale).cast("bigint")


def from_unscaled(unscaled: Column, sql_type: str) -> Column:
    """Convert an unscaled integer to the given decimal type, returning null on overflow."""
    return (unscaled * F.lit(Decimal(1).scaleb(-get_decimal_scale(sql_type)))).try_cast(
        sql_type
    )


def divide_truncate(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding to the nearest integer with ties away from zero."""
    return divide_truncate(2 * dividend, divisor) - divide_truncate(dividend, divisor)
