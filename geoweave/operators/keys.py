"""Key checks and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class KeyViolation(ValueError):
    """A named key holds a null or a repeated value; the load must stop."""


def key_violations(df: DataFrame, key: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Key values that are null or repeated, with how many rows hold them.

    ``group_by`` scopes the check (one key per export, say).  Values compare as
    exact text.  Partial aggregation keeps a hot value from reaching one task
    unreduced.
    """
    cols = [*group_by, key]
    return (df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("record_count"))
            .where(F.col(key).isNull() | (F.col("record_count") > 1)))


def require_unique_key(df: DataFrame, key: Sequence[str], what: str) -> None:
    """Raise ``KeyViolation`` unless ``key`` is non-null and unique in ``df``."""
    null_cond = F.lit(False)
    for k in key:
        null_cond = null_cond | F.col(k).isNull()
    bad = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
           .where(null_cond | (F.col("_n") > 1))
           .limit(1).collect())
    if bad:
        raise KeyViolation(f"{what}: key {list(key)} has a null or repeated value: {bad[0].asDict()}")


def dense_ids(df: DataFrame, group: str, position: str, id_col: str = "id",
              rows_per_bucket: int = 1 << 16) -> DataFrame:
    """Number the rows of each ``group`` 1..n, densely, in the order of ``position``.

    ``position`` is a whole number that is unique in its group, so a row gets
    the same id however the input is split.  A window over a whole group would
    put it in one task: rows are cut into buckets of ``rows_per_bucket``
    positions, a small table of bucket sizes gives each its offset, and a
    window numbers rows inside one bucket only.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(position) / F.lit(rows_per_bucket)))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy(position)
    return (bucketed.join(offsets, [group, "_bucket"])
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop("_bucket", "_offset"))
