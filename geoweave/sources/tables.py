"""Parquet tables by name under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The input tables the jobs read.
ADDRESS_POINTS = "address_points"
FOOTPRINT_SHAPES = "footprint_shapes"
LICENSE_EXPORTS = "license_exports"
MESSY_RECORDS = "messy_records"
GEOCODE_REQUESTS = "geocode_requests"
LABELLED_PAIRS = "labelled_pairs"
CHECKED_RECORDS = "checked_records"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
