"""Geospatial helpers for stop coordinates, using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, radians, sin

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    lat_col: str = "stop_lat", lon_col: str = "stop_lon"
) -> Column:
    """Return whether the coordinates are in range and not the placeholder (0, 0)."""
    latitude = col(lat_col)
    longitude = col(lon_col)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian(lat_col: str, lon_col: str) -> list[Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding edge cases at the poles and antimeridian."""
    latitude = radians(lat_col)
    longitude = radians(lon_col)
    xy_radius = cos(latitude) * EARTH_RADIUS_M
    return [
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (sin(latitude) * EARTH_RADIUS_M).alias("z"),
    ]


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line distance, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
