"""Reading, storing and joining tables at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.session import scratch_path

# A side of a join is sent to every task only up to so many narrow rows.
BROADCAST_ROWS = 200_000
# A task holds this much of a file before it writes it; rows here may be whole texts.
ROW_GROUP_BYTES = 16 << 20


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it from there.

    What builds on it neither repeats its work nor depends on the executors
    that did it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(stored: DataFrame) -> DataFrame:
    """A stored narrow table, marked for broadcast if its counted rows are few; else joins shuffle it."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
