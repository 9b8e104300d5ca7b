"""Geospatial helpers based on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MI = 3958.8


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are valid. The inventory uses (0, 0) for missing."""
    return F.expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
    )


def cartesian_position() -> Column:
    """Return Earth-centred Cartesian coordinates [x, y, z] in miles.

    A grid over these coordinates has no special cases at the poles or the date line.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = EARTH_RADIUS_MI * F.cos(latitude)
    z = EARTH_RADIUS_MI * F.sin(latitude)
    return F.array(xy_radius * F.cos(longitude), xy_radius * F.sin(longitude), z)


def chord_miles(arc_miles: float) -> float:
    """Convert a great-circle distance to a chord length, both in miles."""
    return 2 * EARTH_RADIUS_MI * math.sin(arc_miles / (2 * EARTH_RADIUS_MI))
