"""Address points that stand inside building footprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geometry import polygons
from geoweave.plans.footprints import usable
from geoweave.plans.gazetteer import point_complete_address

# Side of the smallest grid cells, in the unit of the coordinates; each level doubles it.
CELL = 256.0
# Points of one cell that meet its footprints in one task.
CROWD = 5_000


def inside_ring(x: Column, y: Column, ring: Column) -> Column:
    """Whether a line from the point to the right crosses the ring an odd number of times."""
    after = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))

    def crossed(a: Column, b: Column) -> Column:
        side = (b["x"] - a["x"]) * (y - a["y"]) - (x - a["x"]) * (b["y"] - a["y"])
        return ((a["y"] > y) != (b["y"] > y)) & F.when(b["y"] > a["y"], side > 0).otherwise(side < 0)

    return F.aggregate(F.zip_with(ring, after, crossed), F.lit(False), lambda inside, crosses: inside != crosses)


def inside_polygons(x: Column, y: Column, polys: Column) -> Column:
    """Inside the first ring of a polygon and in none of its other rings, its holes."""
    return F.exists(polys, lambda p: inside_ring(x, y, p[0]) & ~F.exists(F.slice(p, 2, F.size(p)), lambda hole: inside_ring(x, y, hole)))


def points_in_footprints(shapes: DataFrame, points: DataFrame) -> DataFrame:
    """(footprint_id, gazetteer_id, address_id, complete_address) of every point in a usable footprint, each pair once.

    Footprints and points meet in grid cells.  A footprint takes the level
    whose cells are larger than itself, so it touches four at most, however
    large it is; a point lies in one cell of each level that occurs.  Points of
    a crowded cell are dealt to several tasks, which all get its footprints.
    """
    vertices = F.flatten("parts")
    low, high = (lambda c: F.array_min(F.transform(vertices, lambda v: v[c]))), (lambda c: F.array_max(F.transform(vertices, lambda v: v[c])))
    boxes = usable(shapes).select(F.col("objectid").alias("footprint_id"), polygons(F.col("parts")).alias("polygons"),
                                  low("x").alias("x0"), high("x").alias("x1"), low("y").alias("y0"), high("y").alias("y1")).where("x0 is not null and y0 is not null")
    level = F.greatest(F.ceil(F.log2(F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(1.0)) / CELL)), F.lit(0)).cast("int")
    boxes = boxes.withColumn("level", level)
    # One row per doubling of size, so few however many footprints.
    levels = sorted(r.level for r in boxes.select("level").distinct().collect())
    at = lambda c: F.floor(F.col(c) / (CELL * F.pow(F.lit(2.0), "level"))).cast("long")
    footprints = boxes.withColumn("column", F.explode(F.sequence(at("x0"), at("x1")))).withColumn("row", F.explode(F.sequence(at("y0"), at("y1"))))

    placed = (points.where("xposition is not null and yposition is not null")
              .select(F.col("objectid").alias("gazetteer_id"), F.col("addressid").alias("address_id"), point_complete_address().alias("complete_address"), F.col("xposition").alias("x"), F.col("yposition").alias("y"))
              .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("column", at("x")).withColumn("row", at("y")))
    cell = ["level", "column", "row"]
    crowded = placed.groupBy(*cell).agg((F.count("*") / CROWD).cast("int").alias("more")).where("more > 0")
    more = F.coalesce("more", F.lit(0))
    placed = placed.join(crowded, cell, "left").withColumn("slot", F.pmod(F.xxhash64("gazetteer_id"), more + 1).cast("int")).drop("more")
    footprints = footprints.join(crowded, cell, "left").withColumn("slot", F.explode(F.sequence(F.lit(0), more))).drop("more")
    return (placed.join(footprints, [*cell, "slot"]).where("x between x0 and x1 and y between y0 and y1").where(inside_polygons(F.col("x"), F.col("y"), F.col("polygons")))
            .select("footprint_id", "gazetteer_id", "address_id", "complete_address"))
