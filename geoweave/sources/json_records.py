"""JSON files holding one list of address records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_address_records(spark: SparkSession, path: str) -> DataFrame:
    """Records with a ``complete_address`` from JSON files each holding one list.

    A file whose top level is a list is read with ``multiLine`` so each list
    element becomes a row; files are read in parallel, one task per file.
    Records without an address are dropped.
    """
    return (spark.read.schema("complete_address string").option("multiLine", "true").json(path)
            .where(F.col("complete_address").isNotNull()))
