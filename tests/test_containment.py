"""Points in footprints against a brute-force test of every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from geoweave.plans import containment

POINTS = "objectid long, addressid long, cmpaddabrv string, addrlastli string, xposition double, yposition double"
SHAPES = "objectid long, shape_type int, parts array<array<struct<x: double, y: double>>>"


def inside(x, y, ring):
    crossed = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            crossed = not crossed
    return crossed


def square(x, y, size, clockwise=True):
    corners = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return corners if clockwise else corners[::-1]


def test_points_in_footprints_equal_brute_force(spark, monkeypatch):
    """Buildings with holes, in two parts, of all sizes and overlapping; one spot holds a crowd of points."""
    monkeypatch.setattr(containment, "CROWD", 20)
    draw = random.Random(7)
    polygons = {}
    for i in range(60):
        size, x, y = draw.choice([20, 90, 300, 5000]), draw.uniform(-3000, 3000), draw.uniform(-3000, 3000)
        polygons[i] = [[square(x, y, size), square(x + size / 4, y + size / 4, size / 3, False)]]
        if i % 3 == 0:
            polygons[i].append([[(x + 2 * size, y), (x + 2.5 * size, y + size), (x + 3 * size, y), (x + 2 * size, y)]])
    shapes = [(i, 5, [ring for polygon in p for ring in polygon]) for i, p in polygons.items()] + [(900, 0, None), (901, 5, [])]
    places = [(draw.uniform(-4000, 4000), draw.uniform(-4000, 4000)) for _ in range(1500)] + [(polygons[1][0][0][0][0] + 1.0, polygons[1][0][0][0][1] + 1.0)] * 100
    points = [(i, None if i % 9 == 0 else i + 5000, "1 Elm St", "Lakeport", x, y) for i, (x, y) in enumerate(places)] + [(9000, 1, "x", "y", None, 1.0)]
    want = {(f, i) for f, parts in polygons.items() for i, (x, y) in enumerate(places) if any(inside(x, y, p[0]) and not any(inside(x, y, h) for h in p[1:]) for p in parts)}
    found = containment.points_in_footprints(spark.createDataFrame(shapes, SHAPES), spark.createDataFrame(points, POINTS).repartition(4))
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) == len(want) and {(r.footprint_id, r.gazetteer_id) for r in rows} == want
    assert {r.complete_address for r in rows} == {"1 elm st lakeport"} and all(r.address_id == (None if r.gazetteer_id % 9 == 0 else r.gazetteer_id + 5000) for r in rows)


def test_no_footprints_hold_no_points(spark):
    points = spark.createDataFrame([(1, 1, "a", "b", 0.0, 0.0)], POINTS)
    assert containment.points_in_footprints(spark.createDataFrame([], SHAPES), points).count() == 0
