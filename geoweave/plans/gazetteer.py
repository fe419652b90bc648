"""The canonical gazetteer: address points renamed, composed and validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import compose_address, sql_compose_address
from geoweave.operators.keys import require_unique_key

# Raw address-point field -> gazetteer column, in gazetteer order.  The
# derived complete_address sits between city_state_zipcode and x_coordinate.
GAZETTEER_COLUMNS = [
    ("objectid", "id"),
    ("addressid", "address_id"),
    ("addrnopref", "address_number_prefix"),
    ("addrno", "address_number"),
    ("addrnosuff", "address_number_suffix"),
    ("addrnosep", "address_number_separator"),
    ("addrnocom", "address_number_common"),
    ("stnameprd", "stnameprd"),
    ("stnameprm", "stnameprm"),
    ("stnameprt", "stnameprt"),
    ("stname", "street_name"),
    ("stnamepot", "stnamepot"),
    ("stnamepod", "stnamepod"),
    ("stnamepom", "stnamepom"),
    ("stnamecom", "stnamecom"),
    ("subaddtype", "subaddress_type"),
    ("subaddid", "subaddress_id"),
    ("subaddelem", "subaddelem"),
    ("subaddcom", "subaddcom"),
    ("lndmrkname", "landmark_name"),
    ("placename", "place_name"),
    ("uspspn", "usps_place_name"),
    ("uspspngnis", "gnis_place_id"),
    ("uspsst", "usps_state"),
    ("zip5", "zipcode"),
    ("gnismuni", "gnis_municipality_id"),
    ("gnistwp", "gnis_township_id"),
    ("gniscnty", "gnis_county_id"),
    ("gnisstate", "gnis_state_id"),
    ("uspsboxtyp", "usps_box_type"),
    ("uspsboxid", "usps_box_id"),
    ("uspsbox", "usps_box"),
    ("addrdeliv", "delivery_address"),
    ("cmpaddabrv", "complete_street_address"),
    ("addrlastli", "city_state_zipcode"),
    (None, "complete_address"),
    ("xposition", "x_coordinate"),
    ("yposition", "y_coordinate"),
    ("longitude", "longitude"),
    ("latitude", "latitude"),
    ("usgridcord", "usng_address"),
    ("pinsource", "pin_source"),
    ("pin", "pin"),
    ("anomaly", "anomaly"),
    ("coordaccu", "coordinate_accuracy"),
    ("univrsldt", "univrsldt"),
    ("editor", "editor"),
    ("edittime", "edit_time"),
    ("edittype", "edit_type"),
    ("pwaeditor", "pwaeditor"),
    ("pwaedtdate", "pwaedtdate"),
    ("pwa_commen", "edit_comment"),
    ("pwa_status", "pwa_status"),
    ("geocode_mu", "geocode_municipality"),
    ("document_s", "document_s"),
    ("comment", "comment"),
]

# The street line and the locality line make up the match string.
ADDRESS_LINE_FIELDS = ("cmpaddabrv", "addrlastli")

# Columns the matcher needs from the gazetteer.
MATCH_COLUMNS = ["id", "address_id", "complete_address", "street_name", "zipcode",
                 "longitude", "latitude"]


def point_complete_address() -> Column:
    """complete_address of an address point: street line + ' ' + locality line."""
    return compose_address(ADDRESS_LINE_FIELDS)


def gazetteer_table(points: DataFrame) -> DataFrame:
    """All 56 gazetteer columns from raw address points (no validation)."""
    cols = []
    for raw, name in GAZETTEER_COLUMNS:
        if raw is None:
            cols.append(point_complete_address().alias(name))
        elif name in ("longitude", "latitude"):
            cols.append(F.col(raw).cast("double").alias(name))
        else:
            cols.append(F.col(raw).alias(name))
    return points.select(*cols)


def build_gazetteer(points: DataFrame) -> DataFrame:
    """The gazetteer rows the matcher reads, after the key check.

    Raises ``KeyViolation`` when any objectid is null or repeated, so a bad
    input never replaces a good gazetteer.
    """
    require_unique_key(points, ["objectid"], "address_points")
    return gazetteer_table(points).select(*MATCH_COLUMNS)


def write_gazetteer(points: DataFrame, path: str, model=None, index_root: str | None = None) -> DataFrame:
    """Validate, then write the 56-column gazetteer to ``path``, replacing it.

    The key check runs first, so a failed build leaves the previous table in
    place.  With a ``model`` and ``index_root`` the block index there is
    brought up to date too, for linking to read.
    Returns the written table read back.
    """
    require_unique_key(points, ["objectid"], "address_points")
    gazetteer_table(points).write.mode("overwrite").parquet(path)
    table = points.sparkSession.read.parquet(path)
    if model is not None and index_root is not None:
        from geoweave.plans.matching import update_block_index
        update_block_index(table, model, index_root)
    return table


def shared_addresses(points: DataFrame) -> DataFrame:
    """Complete addresses that two or more points share.

    Partial aggregation combines a hot address on the map side, so one long
    street holding many points does not land on one task unreduced.
    """
    return (points
            .select(point_complete_address().alias("complete_address"), "objectid", "addressid")
            .groupBy("complete_address")
            .agg(F.count(F.lit(1)).alias("point_count"),
                 F.countDistinct("addressid").alias("address_id_count"),
                 F.min("objectid").alias("first_objectid"))
            .where(F.col("point_count") >= 2))


def missing_coordinates(points: DataFrame) -> DataFrame:
    """Points whose longitude or latitude is null or exactly zero."""
    lon, lat = F.col("longitude"), F.col("latitude")
    bad = lon.isNull() | lat.isNull() | (lon == 0) | (lat == 0)
    return points.where(bad).select(
        "objectid", "addressid", point_complete_address().alias("complete_address"),
        lon.cast("double").alias("longitude"), lat.cast("double").alias("latitude"))


def sample_addresses(points: DataFrame, n: int = 2500, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of n points without replacement.

    Every row gets a pseudo-random 64-bit priority from a seeded hash of its
    id; the n smallest priorities form the sample.  Ordering by an independent
    uniform key makes every n-subset equally likely, and the top-n is a
    per-partition TakeOrderedAndProject, so nothing gathers the whole table.
    """
    priority = F.xxhash64(F.lit(seed).cast("long"), F.col("objectid"))
    return (points
            .select(F.col("objectid").alias("id"), point_complete_address().alias("complete_address"),
                    priority.alias("_priority"))
            .orderBy("_priority", "id")
            .limit(n)
            .drop("_priority"))


_COMPLETE = sql_compose_address(ADDRESS_LINE_FIELDS)

BUILT_GAZETTEER_SQL = f"""
SELECT objectid AS id, addressid AS address_id, {_COMPLETE} AS complete_address,
       stname AS street_name, zip5 AS zipcode,
       CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude
FROM address_points
"""

SHARED_ADDRESSES_SQL = f"""
SELECT complete_address, count(*) AS point_count,
       count(DISTINCT addressid) AS address_id_count, min(objectid) AS first_objectid
FROM (SELECT {_COMPLETE} AS complete_address, objectid, addressid FROM address_points)
GROUP BY complete_address HAVING count(*) >= 2
"""

MISSING_COORDINATES_SQL = f"""
SELECT objectid, addressid, {_COMPLETE} AS complete_address,
       CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude
FROM address_points
WHERE longitude IS NULL OR latitude IS NULL OR longitude = 0 OR latitude = 0
"""
