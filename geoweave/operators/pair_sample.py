"""A uniform sample of candidate pairs that never builds all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.operators.candidates import explode_keys
from geoweave.session import scratch_path

# Rows of one block are numbered in so many parts, so a hot block is no single task's work.
PARTS = 64
# Pairs drawn for each one wanted, so that chance leaves enough.
SPARE = 1.2


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """(key, part, at, name, name_keys): the rows of every block, counted from 0 in each part of it."""
    keyed = explode_keys(rows, "keys", "key").select("key", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"), "id", "keys")
    at = F.row_number().over(Window.partitionBy("key", "part").orderBy("id")) - 1
    return keyed.select("key", "part", at.cast("long").alias("at"), F.col("id").alias(name), F.col("keys").alias(f"{name}_keys"))


def block_sizes(rows: DataFrame, name: str) -> DataFrame:
    """(key, name_n, name_parts): rows of every block, in all and in each part."""
    parts = (explode_keys(rows, "keys", "key").groupBy("key", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"))
             .agg(F.count("*").alias("n")))
    return parts.groupBy("key").agg(F.sum("n").alias(f"{name}_n"), F.sort_array(F.collect_list(F.struct("part", "n"))).alias(f"{name}_parts"))


def place_in(parts: str, number: str) -> Column:
    """struct<at, part> of the row with this number in a block of these parts."""
    return F.expr(f"""aggregate({parts}, struct({number} as at, -1 as part), (s, p) -> if(s.part >= 0, s,
        if(s.at < p.n, struct(s.at as at, p.part as part), struct(s.at - p.n as at, -1 as part))))""")


def sample_candidate_pairs(left: DataFrame, right: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """(left, right): ``n`` of the pairs of ids that share a block key, all equally likely; all, if there are fewer.

    Both tables have a unique id and the array ``keys``.  The pairs of a block are
    numbered without being built, and one is drawn from every ``step`` of them.
    A pair counts in the first block that it shares alone, so sharing
    several makes it no likelier.  The same seed draws the same pairs.
    """
    spark, stored = left.sparkSession, []
    for side in (left, right):
        path = scratch_path(spark, "sampled-side")
        side.select("id", F.transform("keys", lambda key: F.xxhash64(key)).alias("keys")).write.parquet(path)
        stored.append(spark.read.parquet(path))
    left, right = stored
    blocks = block_sizes(left, "l").join(block_sizes(right, "r"), "key").withColumn("pairs", F.col("l_n") * F.col("r_n"))
    total = blocks.agg(F.sum(F.col("pairs").cast("decimal(38,0)"))).first()[0] or 0
    most_keys = left.agg(F.max(F.size("keys"))).first()[0] or 1
    step = max(1, int(total / int(SPARE * most_keys * n + 1)))
    drawn = (blocks.select("*", F.explode(F.expr(f"sequence(0L, (pairs - 1) div {step}L)")).alias("i"))
             .withColumn("pair", F.col("i") * step + F.pmod(F.xxhash64(F.lit(seed), "key", "i"), F.lit(step)))
             .where("pair < pairs")
             .select("key", place_in("l_parts", "pair div r_n").alias("l"), place_in("r_parts", "pair % r_n").alias("r")))
    found = (drawn.select("key", F.col("l.part").alias("part"), F.col("l.at").alias("at"), "r").join(numbered(left, "left"), ["key", "part", "at"])
             .select("key", F.col("r.part").alias("part"), F.col("r.at").alias("at"), "left", "left_keys").join(numbered(right, "right"), ["key", "part", "at"])
             .where(F.col("key") == F.array_min(F.array_intersect("left_keys", "right_keys"))))
    return found.select("left", "right").orderBy(F.xxhash64(F.lit(seed), "left", "right"), "left", "right").limit(n)
