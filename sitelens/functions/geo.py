"""Geodesy for the radius join and distance features.

Points become Earth-centred x, y, z in metres on the WGS-84 ellipsoid.  Below a
few kilometres the straight-line (chord) distance between two such points
agrees with the ellipsoidal geodesic to well under a millimetre, so a radius
test is a comparison of squared chords: no trigonometry per pair, and no
special case at the poles or the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A = 6378137.0            # semi-major axis, metres
WGS84_E2 = 6.69437999014e-3    # first eccentricity squared

# The study area's reference point (downtown) as latitude, longitude in degrees.
DOWNTOWN = (49.2827, -123.1207)
# The study box: latitude 49.0 to 49.4, longitude -123.5 to -122.8.
STUDY_BOX = (49.0, 49.4, -123.5, -122.8)


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a geodetic latitude and longitude in degrees."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(1.0 - WGS84_E2 * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * (1.0 - WGS84_E2) * F.sin(phi)
    return x, y, z


def degree_distance(lat: Column, lon: Column, anchor: tuple[float, float] = DOWNTOWN) -> Column:
    """Planar distance in degrees to the anchor, ignoring longitude shrinkage."""
    return F.sqrt(F.pow(lat - anchor[0], 2) + F.pow(lon - anchor[1], 2))


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float] = STUDY_BOX) -> Column:
    """Inclusive bounding-box test."""
    return lat.between(box[0], box[1]) & lon.between(box[2], box[3])
