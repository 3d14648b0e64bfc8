"""Geodesy and planar geometry as Column expressions.

Points are plain longitude/latitude columns in degrees (NAD83/GRS80 datum).
Polygons are ``array<array<struct<lon, lat>>>``: a list of closed rings,
counter-clockwise outer rings and clockwise holes. Everything here is a
built-in expression (including the ring sums, which use Spark's
higher-order array functions), so it runs inside generated code with no
Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid: semi-major axis in metres and flattening.
GRS80_A = 6378137.0
GRS80_F = 1.0 / 298.257222101
# Mean earth radius for the spherical (haversine) distance, metres.
EARTH_RADIUS_M = 6371008.8
# Statute mile in metres, as used by the drive-time products.
METERS_PER_MILE = 1609.34

# Lower bounds of the length of one degree on GRS80, used to turn a
# distance into a latitude / longitude search box that cannot miss a point:
# the meridian degree is shortest at the equator (110,574.27 m) and a degree
# of longitude at latitude phi is at least a*cos(phi)*pi/180.
MIN_METERS_PER_DEG_LAT = 110574.0
METERS_PER_DEG_LON_EQUATOR = GRS80_A * math.pi / 180.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ellipsoid_distance(lat1: Column | str, lon1: Column | str,
                       lat2: Column | str, lon2: Column | str,
                       a: float = GRS80_A, f: float = GRS80_F) -> Column:
    """Distance in metres on the GRS80 ellipsoid (Lambert's formula).

    Reduced latitudes turn the problem into a central angle on the
    auxiliary sphere; Lambert's first-order flattening correction then
    brings the error under a metre at regional distances. Coincident
    points give 0.
    """
    p1 = F.atan((1.0 - f) * F.tan(F.radians(_c(lat1))))
    p2 = F.atan((1.0 - f) * F.tan(F.radians(_c(lat2))))
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    hav = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))))
    big_p = (p1 + p2) / 2
    big_q = (p2 - p1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(big_p), 2) * F.pow(F.cos(big_q), 2) \
        / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(big_p), 2) * F.pow(F.sin(big_q), 2) \
        / F.pow(F.sin(sigma / 2), 2)
    return F.when(sigma == 0, F.lit(0.0)).otherwise(a * (sigma - f / 2 * (x + y)))


def haversine_distance(lat1: Column | str, lon1: Column | str,
                       lat2: Column | str, lon2: Column | str,
                       radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    la1, la2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = la2 - la1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def planar_sq_distance(lon1: Column | str, lat1: Column | str,
                       lon2: Column | str, lat2: Column | str) -> Column:
    """Squared planar distance in degrees (the order used by index-based
    nearest-neighbour search on unprojected coordinates)."""
    return F.pow(_c(lon1) - _c(lon2), 2) + F.pow(_c(lat1) - _c(lat2), 2)


def _ring_sums(ring: Column) -> Column:
    """Shoelace sums of one closed ring: twice the signed area and the two
    first moments, computed relative to the ring's first point for accuracy
    and shifted back. Rings of fewer than four points give zeros."""
    n = F.size(ring)
    x0 = ring[0]["lon"]
    y0 = ring[0]["lat"]
    edges = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
                       lambda a, b: F.struct(
                           ((a["lon"] - x0) * (b["lat"] - y0)
                            - (b["lon"] - x0) * (a["lat"] - y0)).alias("c"),
                           ((a["lon"] - x0) + (b["lon"] - x0)).alias("sx"),
                           ((a["lat"] - y0) + (b["lat"] - y0)).alias("sy")))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    rel = F.aggregate(edges, zero, lambda acc, e: F.struct(
        (acc["a2"] + e["c"]).alias("a2"),
        (acc["mx"] + e["sx"] * e["c"]).alias("mx"),
        (acc["my"] + e["sy"] * e["c"]).alias("my")))
    shifted = F.struct(rel["a2"].alias("a2"),
                       (rel["mx"] + 3 * rel["a2"] * x0).alias("mx"),
                       (rel["my"] + 3 * rel["a2"] * y0).alias("my"))
    return F.when(n >= 4, shifted).otherwise(zero)


def polygon_area_centroid(rings: Column | str) -> Column:
    """Signed planar area (square degrees) and area-weighted centroid of a
    polygon given as closed rings; holes (clockwise) subtract.

    Returns ``struct<area, cent_lon, cent_lat>``; a zero total area gives a
    null centroid.
    """
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    total = F.aggregate(F.transform(F.coalesce(_c(rings), F.array().cast(
        "array<array<struct<lon:double,lat:double>>>")), _ring_sums), zero,
        lambda acc, r: F.struct((acc["a2"] + r["a2"]).alias("a2"),
                                (acc["mx"] + r["mx"]).alias("mx"),
                                (acc["my"] + r["my"]).alias("my")))
    area = total["a2"] / 2
    return F.struct(
        area.alias("area"),
        F.when(total["a2"] != 0, total["mx"] / (3 * total["a2"])).alias("cent_lon"),
        F.when(total["a2"] != 0, total["my"] / (3 * total["a2"])).alias("cent_lat"))
