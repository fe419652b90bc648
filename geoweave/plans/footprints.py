"""Building footprints: attributes, addresses, geometry and the loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.geometry import (SOURCE_SRID, TARGET_SRID, inverse_transverse_mercator,
                                         multipolygon_ewkt, polygons, reproject_polygons)
from geoweave.functions.text import trim_spaces_or_null
from geoweave.operators.keys import require_unique_key
from geoweave.session import spread

# Text attributes cleaned of surrounding spaces.
TEXT_ATTRIBUTES = ["pre_dir1", "st_name1", "st_type1", "suf_dir1", "unit_name", "label_hous"]

# Locality appended to every footprint address.
LOCALITY = "Chicago, IL"

POLYGON_SHAPE = 5


def clean_attributes(shapes: DataFrame) -> DataFrame:
    return shapes.select("objectid", *[trim_spaces_or_null(c).alias(c) for c in TEXT_ATTRIBUTES])


def _round_half_even(c: str):
    return F.bround(F.col(c), 0).cast("long")


def footprint_address():
    """'<from> <dir> <name> <type> Chicago, IL' or '<from>-<last two of to> ...'; else null."""
    frm, to = _round_half_even("f_add1"), _round_half_even("t_add1")
    street = [F.coalesce(trim_spaces_or_null(c), F.lit("")) for c in ("pre_dir1", "st_name1", "st_type1")]
    tail = F.concat_ws(" ", *street, F.lit(LOCALITY))
    single = F.concat_ws(" ", frm.cast("string"), tail)
    ranged = F.concat_ws(" ", F.concat(frm.cast("string"), F.lit("-"), F.right(to.cast("string"), F.lit(2))), tail)
    return (F.when(frm.isNull() | to.isNull() | (frm == 0), F.lit(None).cast("string"))
            .when(frm == to, single).otherwise(ranged))


def footprint_addresses(shapes: DataFrame) -> DataFrame:
    return shapes.select("objectid", _round_half_even("f_add1").alias("from_address"),
                         _round_half_even("t_add1").alias("to_address"),
                         footprint_address().alias("complete_address"))


def usable(shapes: DataFrame) -> DataFrame:
    """Records with a polygon shape and at least one ring, spread for the geometry work."""
    return spread(shapes.where((F.col("shape_type") == POLYGON_SHAPE) & (F.size("parts") > 0)))


def shape_rejects(shapes: DataFrame) -> DataFrame:
    rings = F.when(F.col("parts").isNotNull(), F.size("parts")).cast("int")
    bad = (F.col("shape_type") != POLYGON_SHAPE) | F.col("parts").isNull() | (F.size("parts") == 0)
    return shapes.where(bad).select("objectid", "shape_type", rings.alias("ring_count"))


def ewkt(shapes: DataFrame) -> DataFrame:
    polys = usable(shapes).select("objectid", polygons(F.col("parts")).alias("p"))
    return polys.select("objectid", multipolygon_ewkt(F.col("p"), SOURCE_SRID).alias("ewkt"),
                        F.size("p").cast("int").alias("polygon_count"))


def vertices_lonlat(shapes: DataFrame) -> DataFrame:
    """One row per vertex with its polygon, ring and vertex positions."""
    polys = usable(shapes).select("objectid", polygons(F.col("parts")).alias("p"))
    v = (polys.select("objectid", F.posexplode("p").alias("polygon", "rings"))
         .select("objectid", "polygon", F.posexplode("rings").alias("ring", "verts"))
         .select("objectid", "polygon", "ring", F.posexplode("verts").alias("vertex", "xy")))
    lon, lat = inverse_transverse_mercator(F.col("xy.x"), F.col("xy.y"))
    return v.select("objectid", F.col("polygon").cast("int"), F.col("ring").cast("int"),
                    F.col("vertex").cast("int"), lon.alias("longitude"), lat.alias("latitude"))


def footprint_table(shapes: DataFrame) -> DataFrame:
    """The loaded footprints: renamed integer attributes, address, link columns, geometry."""
    kept = usable(shapes)
    return kept.select(
        F.col("objectid").alias("id"),
        _round_half_even("bldg_id").alias("building_id"),
        _round_half_even("f_add1").alias("from_address"),
        _round_half_even("t_add1").alias("to_address"),
        trim_spaces_or_null("pre_dir1").alias("street_direction"),
        trim_spaces_or_null("st_name1").alias("street_name"),
        trim_spaces_or_null("st_type1").alias("street_type"),
        _round_half_even("stories").alias("stories"),
        _round_half_even("year_built").alias("year_built"),
        footprint_address().alias("complete_address"),
        F.lit(None).cast("long").alias("address_id"),
        F.lit(None).cast("double").alias("match_confidence"),
        reproject_polygons(polygons(F.col("parts"))).alias("geom"),
        F.lit(TARGET_SRID).alias("srid"))


# The footprints table: column, raw attribute and how it is read.  The address
# and the geometry follow these.
ATTRIBUTES = [
    ("id", "objectid", "as is"), ("building_id", "bldg_id", "integer"), ("building_status", "bldg_statu", "text"), ("from_address", "f_add1", "integer"),
    ("to_address", "t_add1", "integer"), ("street_direction", "pre_dir1", "text"), ("street_name", "st_name1", "text"), ("street_type", "st_type1", "text"),
    ("unit_name", "unit_name", "text"), ("non_standard", "non_standa", "text"), ("building_name_1", "bldg_name1", "text"), ("building_name_2", "bldg_name2", "text"),
    ("comments", "comments", "text"), ("stories", "stories", "integer"), ("original_building_id", "orig_bldg_", "integer"), ("footprint_source", "footprint_", "text"),
    ("create_user", "create_use", "text"), ("building_creation_date", "bldg_creat", "as is"), ("building_active_date", "bldg_activ", "as is"), ("building_end_date", "bldg_end_d", "as is"),
    ("demolished_date", "demolished", "as is"), ("edit_date", "edit_date", "as is"), ("edit_user_id", "edit_useri", "text"), ("edit_source", "edit_sourc", "text"),
    ("qc_date", "qc_date", "as is"), ("qc_userid", "qc_userid", "text"), ("qc_source", "qc_source", "text"), ("x_coordinate", "x_coord", "as is"),
    ("y_coordinate", "y_coord", "as is"), ("harris_str", "harris_str", "text"), ("number_of_units", "no_of_unit", "integer"), ("number_of_stories", "no_stories", "integer"),
    ("year_built", "year_built", "integer"), ("building_square_footage", "bldg_sq_fo", "integer"), ("building_condition", "bldg_condi", "text"), ("condition_date", "condition_", "as is"),
    ("vacancy_status", "vacancy_st", "text"), ("label_house", "label_hous", "text"), ("street_suffix", "suf_dir1", "text"), ("shape_area", "shape_area", "as is"),
    ("shape_len", "shape_len", "as is"),
]


def write_footprint_table(shapes: DataFrame, path: str) -> DataFrame:
    """Write the footprints with all their attributes, replacing the table at ``path``, and return it as read back.

    A null or repeated id raises ``KeyViolation`` before anything is written.
    """
    kept = usable(shapes)
    require_unique_key(kept, ["objectid"], "footprint_shapes")
    read = {"integer": _round_half_even, "text": trim_spaces_or_null, "as is": F.col}
    table = kept.select(*(read[how](raw).alias(name) for name, raw, how in ATTRIBUTES), footprint_address().alias("complete_address"),
                        F.lit(None).cast("long").alias("address_id"), reproject_polygons(polygons(F.col("parts"))).alias("geom"))
    table.write.mode("overwrite").parquet(path)
    return shapes.sparkSession.read.parquet(path)


def load_footprints(shapes: DataFrame, path: str | None = None) -> DataFrame:
    """Validate ids, build the table and (when ``path`` is given) replace it there."""
    require_unique_key(usable(shapes), ["objectid"], "footprint_shapes")
    table = footprint_table(shapes)
    if path is None:
        return table
    table.write.mode("overwrite").parquet(path)
    return shapes.sparkSession.read.parquet(path)


CLEAN_ATTRIBUTES_SQL = "SELECT objectid, " + ", ".join(
    f"nullif(trim({c}, ' '), '') AS {c}" for c in TEXT_ATTRIBUTES) + " FROM footprint_shapes"

_FROM = "CAST(round_even(f_add1, 0) AS BIGINT)"
_TO = "CAST(round_even(t_add1, 0) AS BIGINT)"
_TAIL = ("coalesce(nullif(trim(pre_dir1, ' '), ''), '') || ' ' || coalesce(nullif(trim(st_name1, ' '), ''), '') "
         "|| ' ' || coalesce(nullif(trim(st_type1, ' '), ''), '') || ' Chicago, IL'")

FOOTPRINT_ADDRESSES_SQL = f"""
SELECT objectid, {_FROM} AS from_address, {_TO} AS to_address,
  CASE WHEN {_FROM} IS NULL OR {_TO} IS NULL OR {_FROM} = 0 THEN NULL
       WHEN {_FROM} = {_TO} THEN CAST({_FROM} AS VARCHAR) || ' ' || {_TAIL}
       ELSE CAST({_FROM} AS VARCHAR) || '-' || right(CAST({_TO} AS VARCHAR), 2) || ' ' || {_TAIL} END
  AS complete_address
FROM footprint_shapes
"""

SHAPE_REJECTS_SQL = """
SELECT objectid, shape_type, CAST(len(parts) AS INTEGER) AS ring_count
FROM footprint_shapes WHERE shape_type <> 5 OR parts IS NULL OR len(parts) = 0
"""
