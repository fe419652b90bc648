"""Footprints: reference SQL, geometry rules and the projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from geoweave.functions.geometry import inverse_transverse_mercator, multipolygon_ewkt, polygons


def test_projection_origin_and_downtown(spark):
    df = spark.createDataFrame([(984250.0, 0.0), (1176000.0, 1900000.0)], "x double, y double")
    lon, lat = inverse_transverse_mercator(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    assert got[0]["lon"] == pytest.approx(-88.333333, abs=1e-6)
    assert got[0]["lat"] == pytest.approx(36.666667, abs=1e-6)
    assert got[1]["lon"] == pytest.approx(-87.629197, abs=1e-6)
    assert got[1]["lat"] == pytest.approx(41.880964, abs=1e-6)


def _ring(points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


CW = _ring([(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)])            # clockwise, y up
HOLE = _ring([(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)])              # counter-clockwise
CW2 = _ring([(20, 0), (20, 5.5), (25, 5.5), (25, 0), (20, 0)])


def _shortest(v):
    text = repr(v)
    return text[:-2] if text.endswith(".0") else text


def _expected_ewkt(rings):
    polys = []
    for i, r in enumerate(rings):
        area = sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(r, r[1:] + r[:1])) / 2
        if area < 0 or i == 0:
            polys.append([r])
        else:
            polys[-1].append(r)
    body = ", ".join("(" + ", ".join("(" + ", ".join(f"{_shortest(v['x'])} {_shortest(v['y'])}" for v in r) + ")"
                                     for r in p) + ")" for p in polys)
    return f"SRID=3435;MULTIPOLYGON({body})", len(polys)


@pytest.mark.parametrize("rings", [[CW], [CW, HOLE], [CW, HOLE, CW2], [HOLE, CW], [HOLE]])
def test_ewkt_groups_rings_by_orientation(spark, rings):
    df = spark.createDataFrame([(rings,)], "parts array<array<struct<x:double,y:double>>>")
    row = df.select(multipolygon_ewkt(polygons(F.col("parts"))).alias("w"),
                    F.size(polygons(F.col("parts"))).alias("n")).first()
    assert (row["w"], row["n"]) == _expected_ewkt(rings)
