"""Delay and travel measures for an hourly reading.

Given speed v, free-flow speed f, station length L and flow q, the delay per vehicle is L/v - L/f
hours, vehicle miles travelled is qL and vehicle hours travelled is qL/v. A speed of zero means
"not measured", and a null flow is treated as zero.

Lengths are represented in thousandths and speeds and flows in hundredths, so integer division
yields each measure in thousandths with a single exact rounding. Results that overflow their column
type are null.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopmart.functions.fixed_point import (
    from_unscaled,
    divide_truncate,
    divide_half_up,
    to_unscaled,
)
from loopmart.schemas import FACT_VALUES, READING_VALUES

CONGESTED_BELOW_MPH = 35
MAX_PLAUSIBLE_FLOW = 20_000

_HUNDREDTHS = 100


@dataclass(frozen=True)
class DelayModel:
    """Parameters for computing delay: the free-flow speed and the default station length."""

    free_flow_mph: Decimal = Decimal(65)
    default_length_mi: Decimal = Decimal("0.5")

    def free_flow_speed(self) -> Column:
        """Return the reference speed against which delay is measured."""
        return F.lit(self.free_flow_mph).cast(FACT_VALUES["free_flow_speed_mph"])

    def length(self) -> Column:
        """Return the station's segment length in miles, or the default if it is null."""
        default = F.lit(self.default_length_mi).cast(
            READING_VALUES["station_length_mi"]
        )
        return F.coalesce("station_length_mi", default)


STANDARD_DELAY = DelayModel()


class Measures:
    """Measures derived from a reading's speed, length and flow columns under a delay model."""

    def __init__(self, model: DelayModel = STANDARD_DELAY):
        self._speed = F.nullifzero(to_unscaled(F.col("avg_speed_mph"), 2))
        self._free_flow = to_unscaled(model.free_flow_speed(), 2)
        self._length = to_unscaled(model.length(), 3)
        self._distance = self._length * F.zeroifnull(
            to_unscaled(F.col("total_flow_veh"), 2)
        )

    def delay_minutes(self) -> Column:
        """Return the delay per vehicle in minutes relative to free flow, floored at zero."""
        delay = self._time_lost(self._length * (60 * _HUNDREDTHS))
        return from_unscaled(delay, FACT_VALUES["delay_min_per_veh"])

    def delay_vehicle_hours(self) -> Column:
        """Return the total delay in vehicle-hours relative to free flow, floored at zero."""
        return from_unscaled(
            self._time_lost(self._distance), FACT_VALUES["delay_veh_hours"]
        )

    def vehicle_miles(self) -> Column:
        """Return vehicle miles travelled (VMT)."""
        return from_unscaled(
            divide_half_up(self._distance, _HUNDREDTHS), FACT_VALUES["vmt"]
        )

    def vehicle_hours(self) -> Column:
        """Return vehicle hours travelled (VHT)."""
        return from_unscaled(
            divide_half_up(self._distance, self._speed), FACT_VALUES["vht"]
        )

    def _time_lost(self, distance: Column) -> Column:
        speed, free_flow = self._speed, self._free_flow
        # Cross-multiply only the remainders, since using the full distance could overflow.
        integer_part = divide_truncate(distance, speed) - divide_truncate(
            distance, free_flow
        )
        remainder = (distance % speed) * free_flow - (distance % free_flow) * speed
        delay = integer_part + F.floor(remainder / (speed * free_flow) + 0.5)
        # Avoid ``greatest``: it ignores nulls, so every ramp would get a delay of zero.
        return F.when(delay < 0, 0).otherwise(delay)


def is_congested(speed_col: str = "avg_speed_mph") -> Column:
    """Check whether a speed was measured and is below the congestion threshold."""
    return (F.col(speed_col) > 0) & (F.col(speed_col) < CONGESTED_BELOW_MPH)


def is_mainline_with_speed() -> Column:
    """Check whether a reading is from the mainline and has a valid speed."""
    return F.expr("lane_type = 'ML' AND avg_speed_mph > 0")


def has_plausible_flow() -> Column:
    """Check whether a reading's flow is within the plausible hourly range for a freeway."""
    return F.col("total_flow_veh").between(0, MAX_PLAUSIBLE_FLOW)
