"""Geospatial distance expressions. Coordinates are in degrees and distances are in metres."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lon: Column


class Projection(NamedTuple):
    """A point's projection onto a segment: the distance to the segment and the fraction along it (0 to 1)."""

    distance_m: Column
    fraction: Column


def point(lat: str, lon: str) -> Point:
    """Build a Point from latitude and longitude column names."""
    return Point(col(lat), col(lon))


def is_valid_point(location: Point) -> Column:
    """Check that coordinates are in range and are not the (0, 0) reported by a GPS receiver without a fix."""
    in_range = location.lat.between(-90, 90) & location.lon.between(-180, 180)
    return in_range & ((location.lat != 0) | (location.lon != 0))


def haversine_distance_m(a: Point, b: Point) -> Column:
    """Return the haversine distance, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(b.lat - a.lat) / 2), 2)
    lon_term = F.pow(sin(radians(b.lon - a.lon) / 2), 2)
    haversine = lat_term + cos(radians(a.lat)) * cos(radians(b.lat)) * lon_term
    return (
        2 * EARTH_RADIUS_M * asin(when(haversine > 1, 1.0).otherwise(sqrt(haversine)))
    )


def to_cartesian(location: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding discontinuities at the antimeridian and poles."""
    lat = radians(location.lat)
    lon = radians(location.lon)
    xy_radius = EARTH_RADIUS_M * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_M * sin(lat)


def project_on_segment(location: Point, start: Point, end: Point) -> Projection:
    """Project a point onto a line segment, using a planar approximation centred on the point."""
    lon_scale = cos(radians(location.lat))
    x = (start.lon - location.lon) * lon_scale
    y = start.lat - location.lat
    dx = (end.lon - start.lon) * lon_scale
    dy = end.lat - start.lat
    raw_fraction = try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    # A zero-length segment yields null, which `greatest` ignores, so the point projects onto the start.
    fraction = least(greatest(raw_fraction, lit(0.0)), lit(1.0))
    distance_deg = sqrt(F.pow(x + fraction * dx, 2) + F.pow(y + fraction * dy, 2))
    return Projection(distance_deg * METRES_PER_DEGREE, fraction)
