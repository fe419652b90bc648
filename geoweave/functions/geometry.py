"""Footprint geometry as column expressions over nested arrays.

A shape is ``array<array<struct<x,y>>>`` (rings of vertices).  Rings are
grouped into polygons by orientation, rendered as extended WKT, and
reprojected from Illinois East state-plane feet to longitude/latitude, all
with Spark's higher-order functions so the work stays on the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_SRID = 3435
TARGET_SRID = 4326

# EPSG:3435 (NAD83 / Illinois East, US survey feet): transverse Mercator on
# GRS80.  NAD83 is taken as WGS84.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
ORIGIN_LAT_DEG = 36.0 + 40.0 / 60.0
CENTRAL_MERIDIAN_DEG = -(88.0 + 20.0 / 60.0)
SCALE = 0.999975
FALSE_EASTING_M = 300000.0
FALSE_NORTHING_M = 0.0
US_SURVEY_FOOT_M = 1200.0 / 3937.0


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a ring with y up: negative for clockwise rings."""
    n = F.size(ring)

    def step(acc, i):
        a = ring[i]
        b = ring[(i + 1) % n]
        return acc + a["x"] * b["y"] - b["x"] * a["y"]

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), step) / 2.0


def polygon_index(parts: Column) -> Column:
    """Per ring, the 0-based polygon it belongs to.

    A clockwise ring starts a new polygon; a counter-clockwise ring is a hole
    of the polygon before it, or starts one when no polygon exists yet (the
    first ring).
    """
    starts = F.transform(parts, lambda r, j: (ring_signed_area(r) < 0) | (j == 0))
    return F.transform(starts, lambda s, j: F.size(F.filter(F.slice(starts, 1, j + 1), lambda v: v)) - 1)


def polygons(parts: Column) -> Column:
    """Rings grouped into polygons in stored order: array<array<ring>>."""
    idx = polygon_index(parts)
    tagged = F.arrays_zip(parts.alias("ring"), idx.alias("p"))
    count = F.array_max(idx) + 1
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda p: F.transform(F.filter(tagged, lambda t: t["p"] == p), lambda t: t["ring"]))


def number_text(v: Column) -> Column:
    """Shortest decimal text of a double, no exponent, no trailing '.0'."""
    s = v.cast("string")
    plain = F.when(s.contains("E"), F.regexp_replace(v.cast("decimal(38,12)").cast("string"), r"\.?0+$", "")).otherwise(s)
    return F.regexp_replace(plain, r"\.0$", "")


def multipolygon_ewkt(polys: Column, srid: int = SOURCE_SRID) -> Column:
    """'SRID=n;MULTIPOLYGON(((x y, ...), ...), ...)'."""
    def vertex(v):
        return F.concat(number_text(v["x"]), F.lit(" "), number_text(v["y"]))

    def ring(r):
        return F.concat(F.lit("("), F.array_join(F.transform(r, vertex), ", "), F.lit(")"))

    def polygon(p):
        return F.concat(F.lit("("), F.array_join(F.transform(p, ring), ", "), F.lit(")"))

    return F.concat(F.lit(f"SRID={srid};MULTIPOLYGON("), F.array_join(F.transform(polys, polygon), ", "), F.lit(")"))


def _meridian_arc_coefficients(e2: float):
    e4, e6 = e2 * e2, e2 * e2 * e2
    return (1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256,
            3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024,
            15 * e4 / 256 + 45 * e6 / 1024,
            35 * e6 / 3072)


def _tm_constants():
    f = 1.0 / GRS80_INV_F
    e2 = 2 * f - f * f
    c0, c2, c4, c6 = _meridian_arc_coefficients(e2)
    lat0 = math.radians(ORIGIN_LAT_DEG)
    m0 = GRS80_A * (c0 * lat0 - c2 * math.sin(2 * lat0) + c4 * math.sin(4 * lat0) - c6 * math.sin(6 * lat0))
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    return e2, e2 / (1 - e2), c0, m0, e1


def inverse_transverse_mercator(x_ft: Column, y_ft: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees of an EPSG:3435 point in US survey feet.

    Snyder's inverse series for the ellipsoidal transverse Mercator (USGS
    Professional Paper 1395, eqs. 8-18 to 8-25), written as column
    arithmetic so it runs inside generated code.
    """
    e2, ep2, c0, m0, e1 = _tm_constants()
    x = x_ft * US_SURVEY_FOOT_M - FALSE_EASTING_M
    y = y_ft * US_SURVEY_FOOT_M - FALSE_NORTHING_M
    mu = (F.lit(m0) + y / SCALE) / (GRS80_A * c0)
    phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * e1 ** 3 / 96) * F.sin(6 * mu)
            + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    sin1, cos1, tan1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c1 = ep2 * cos1 * cos1
    t1 = tan1 * tan1
    w = F.lit(1.0) - e2 * sin1 * sin1
    n1 = GRS80_A / F.sqrt(w)
    r1 = GRS80_A * (1 - e2) / F.pow(w, 1.5)
    d = x / (n1 * SCALE)
    d2 = d * d
    lat = phi1 - (n1 * tan1 / r1) * (
        d2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * ep2) * d2 * d2 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * ep2 - 3 * c1 * c1) * d2 * d2 * d2 / 720)
    lon = F.lit(math.radians(CENTRAL_MERIDIAN_DEG)) + (
        d - (1 + 2 * t1 + c1) * d2 * d / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * ep2 + 24 * t1 * t1) * d2 * d2 * d / 120) / cos1
    return F.degrees(lon), F.degrees(lat)


def reproject_polygons(polys: Column) -> Column:
    """Every vertex of array<array<array<struct<x,y>>>> to (lon, lat) as (x, y)."""
    def vertex(v):
        lon, lat = inverse_transverse_mercator(v["x"], v["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(polys, lambda p: F.transform(p, lambda r: F.transform(r, vertex)))
