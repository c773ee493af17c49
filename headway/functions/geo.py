"""Distances on the WGS84 ellipsoid without a geometry library.

Points become Earth-centred x, y, z coordinates; the straight line between two
points, corrected for curvature, matches the geodesic to well under a
millimetre at the 10 km search limit.  Cubic cells over those coordinates turn
radius searches into equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (metres) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
_F = 1.0 / WGS84_INV_F
_E2 = _F * (2.0 - _F)
# Mean Earth radius for the chord-to-arc correction.
_MEAN_RADIUS = 6371008.8

# Cell sizes are powers of two metres: level L has cells 2**L wide.
MAX_LEVEL = 14  # 16,384 m covers the 10 km radius limit


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi = F.radians(lat)
    lam = F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(1.0 - _E2 * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * (1.0 - _E2) * F.sin(phi)
    return x, y, z


def chord_to_arc(chord: Column) -> Column:
    """Arc length for a chord: c * (1 + c^2 / (24 R^2)), exact to micrometres at 10 km."""
    return chord * (1.0 + chord * chord / (24.0 * _MEAN_RADIUS * _MEAN_RADIUS))


def distance_m(x1: Column, y1: Column, z1: Column, x2: Column, y2: Column, z2: Column) -> Column:
    chord = F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2) + F.pow(z1 - z2, 2))
    return chord_to_arc(chord)


def level_for_radius(radius_m: Column) -> Column:
    """Smallest level whose cells are at least as wide as the radius."""
    return F.greatest(
        F.lit(0), F.least(F.lit(MAX_LEVEL), F.ceil(F.log2(radius_m.cast("double"))))
    ).cast("int")


def cell(coord: Column, level: Column) -> Column:
    return F.floor(coord / F.pow(F.lit(2.0), level)).cast("bigint")


def cell_levels() -> Column:
    return F.sequence(F.lit(0), F.lit(MAX_LEVEL))

