"""Groups of near-duplicate texts by one-permutation MinHash.

One hash per word shingle gives the whole signature: the hash range is cut
into bins, and the smallest hash of each bin is kept.  An empty bin takes the
value of the first filled one in an order of its own (optimal densification).
Bands of the signature are buckets.

In a bucket, texts aren't paired with each other but with one centre, the text
that shares most buckets, and each such edge is confirmed on the full sets of
shingles.  Where that leaves a bucket in several components, further centres
follow until they link nothing new.  Then the texts outside its largest
component are compared with those of the others, so no link is lost: bitmaps of
both sets rule out nearly all of these pairs where they meet.  Texts with equal
sets count as one throughout.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.components import connected_components
from geoweave.llm.tables import small_side, store
from geoweave.llm.words import distinct, limit_batches, text_ranges

SHINGLE = 5
# At a similarity of 0.75, one pair in 300,000 shares none of 64 bands of 6 bins.
BANDS, ROWS = 64, 6
BINS = BANDS * ROWS
# Least similarity in hundredths.
SIMILAR = 75
# Bits that outline a set; each shingle sets one of them.
OUTLINE = 2048
# Texts outside the largest component of a bucket that one task compares with the others.
OUTSIDERS = 64

_draw = np.random.default_rng(20)
FACTORS = _draw.integers(1, 1 << 63, max(SHINGLE, ROWS), dtype=np.uint64) | np.uint64(1)


@functools.cache
def bin_orders() -> np.ndarray:
    """For each bin, the rank of every other bin in its own random order."""
    return np.argsort(np.random.default_rng(21).random((BINS, BINS)), axis=1).astype(np.uint16)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that their high bits are as random as the low ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer words than a shingle is one shingle; one without words has none.
    """
    out: list[np.ndarray] = []
    for start, end in text_ranges(texts):
        found = [text.encode("utf-8", "replace").lower().split() for text in texts[start:end]]
        codes, names = distinct([w for x in found for w in x])
        hashes = mix(pd.util.hash_array(names)[codes]) if len(names) else np.zeros(0, np.uint64)
        whole = max(0, len(hashes) - SHINGLE + 1)
        runs = np.zeros(whole, np.uint64)
        for j in range(SHINGLE):
            runs += hashes[j:j + whole] * FACTORS[j]
        runs, at = mix(runs), 0
        for words in map(len, found):
            if words >= SHINGLE:
                out.append(np.unique(runs[at:at + words - SHINGLE + 1]))
            elif words:
                out.append(mix((hashes[at:at + words] * FACTORS[:words]).sum(keepdims=True) + np.uint64(words)))
            else:
                out.append(np.zeros(0, np.uint64))
            at += words
    return out


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; ``shingles`` is sorted, as the bins are, and not empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled, out = bins[first], np.zeros(BINS, np.uint64)
    out[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        out[empty] = shingles[first[bin_orders()[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def outline(shingles: np.ndarray) -> np.ndarray:
    """OUTLINE bits as 64-bit numbers; a bit is set if a shingle falls on it."""
    bits = np.zeros(OUTLINE, np.uint8)
    bits[(shingles % np.uint64(OUTLINE)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def sketch(text: Column) -> Column:
    """struct<n, set_id, buckets array<long>>; a text without words has n = 0, no set_id and no buckets."""
    limit_batches()

    @F.arrow_udf("struct<n: bigint, set_id: bigint, buckets: array<bigint>>")
    def sketch_of(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(pc.fill_null(texts, "").to_pylist())
        none = np.zeros(0, np.uint64)
        bands = [mix((signature(s).reshape(BANDS, ROWS) * FACTORS[:ROWS]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)) if len(s) else none for s in sets]
        ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), ids, lists(bands)], ["n", "set_id", "buckets"])

    return sketch_of(text)


def shingled(text: Column) -> Column:
    """struct<set_id, shingles array<long>, bits array<long>> of each text with words."""
    limit_batches()

    @F.arrow_udf("struct<set_id: bigint, shingles: array<bigint>, bits: array<bigint>>")
    def shingles_of(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(pc.fill_null(texts, "").to_pylist())
        return pa.StructArray.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), lists(sets), lists([outline(s) for s in sets])], ["set_id", "shingles", "bits"])

    return shingles_of(text)


def sizes_allow(a: str, b: str) -> Column:
    """Sets whose sizes differ too much can't be similar."""
    return 100 * F.least(a, b) >= SIMILAR * F.greatest(a, b)


def outlines_allow(a: str, b: str) -> Column:
    """Whether two sets, structs of n, ones and bits, can be similar.

    Each bit that only one set has is a shingle that the other lacks, so this
    never rules out a similar pair.
    """
    common = F.aggregate(F.zip_with(f"{a}.bits", f"{b}.bits", lambda x, y: F.bit_count(x.bitwiseAND(y))), F.lit(0), lambda total, x: total + x)
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.ones"), F.col(f"{b}.n") - F.col(f"{b}.ones")) + common
    return sizes_allow(f"{a}.n", f"{b}.n") & ((100 + SIMILAR) * most >= SIMILAR * (F.col(f"{a}.n") + F.col(f"{b}.n")))


class Sets:
    """The full shingle sets of the texts that occur in candidate pairs."""

    def __init__(self, documents: DataFrame, sketches: DataFrame, members: DataFrame):
        wanted = members.select("set_id").distinct()
        holders = sketches.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        holders = small_side(store(holders.select("doc_id", F.col("set_id").alias("wanted")), "set-holders"))
        texts = documents.select("doc_id", "text").join(holders, "doc_id").select("wanted", shingled(F.col("text")).alias("s"))
        # Rows that share a doc_id may hold other texts.
        self.table = store(texts.where("s.set_id = wanted").select("s.*").dropDuplicates(["set_id"]), "shingle-sets")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of set ids that are similar enough."""
        side = lambda name: self.table.select(F.col("set_id").alias(name), F.col("shingles").alias("of_" + name))
        both = F.size(F.array_intersect("of_a", "of_b"))
        return (pairs.join(side("b"), "b").join(side("a"), "a")
                .where(100 * both >= SIMILAR * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def similar_sets(documents: DataFrame, sketches: DataFrame) -> DataFrame:
    """(node, root) of every set in a component but its smallest."""
    placed = sketches.where("n > 0").select("set_id", "n", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high").select("bucket")
    members = store(placed.join(shared, "bucket").distinct(), "bucket-members")
    sets = Sets(documents, sketches, members)

    degrees = members.groupBy("set_id").agg(F.count("*").alias("degree"))
    centres = members.join(degrees, "set_id").groupBy("bucket").agg(F.max(F.struct("degree", "set_id", "n")).alias("c"))
    star = (members.join(centres.select("bucket", F.col("c.set_id").alias("a"), F.col("c.n").alias("of_centre")), "bucket")
            .where((F.col("a") != F.col("set_id")) & sizes_allow("n", "of_centre")).select("a", F.col("set_id").alias("b")).distinct())
    links = store(sets.similar(star), "similar-sets")
    roots = connected_components(links)

    turn = 0
    while True:
        mixed = store(mixed_buckets(members, roots, sets), "mixed-buckets")
        # Another centre for each bucket, until they link nothing new.
        others = mixed.where("root <> main").groupBy("bucket").agg(F.max_by(F.struct("root", "set"), F.xxhash64("set.set_id", F.lit(turn))).alias("centre"))
        star = mixed.join(others, "bucket").where((F.col("root") != F.col("centre.root")) & outlines_allow("set", "centre.set"))
        found = store(sets.similar(pairs_of(star, "set", "centre.set")), "similar-sets")
        if found.isEmpty():
            break
        roots, turn = connected_components(roots.toDF("a", "b").union(found)), turn + 1

    # Each text outside the largest component meets those of other components once.
    slots = F.expr(f"cast(outsiders div {OUTSIDERS} as int)")
    outside = mixed.where("root <> main").select("bucket", F.pmod(F.xxhash64("set.set_id"), slots + 1).cast("int").alias("slot"), F.col("root").alias("root_a"), F.col("set").alias("one"))
    inside = mixed.withColumn("slot", F.explode(F.sequence(F.lit(0), slots)))
    once = (F.col("root") == F.col("main")) | (F.col("one.set_id") < F.col("set.set_id"))
    # Few rows make many pairs here, so tasks aren't merged by the size of their rows.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outside, inside = (side.repartition(tasks, "bucket", "slot") for side in (outside, inside))
    left = outside.join(inside, ["bucket", "slot"]).where((F.col("root") != F.col("root_a")) & once & outlines_allow("one", "set"))
    found = store(sets.similar(pairs_of(left, "one", "set")), "similar-sets")
    return roots if found.isEmpty() else connected_components(roots.toDF("a", "b").union(found))


def pairs_of(df: DataFrame, a: str, b: str) -> DataFrame:
    """(a, b): the ids of two sets side by side, each pair once."""
    return df.select(F.least(f"{a}.set_id", f"{b}.set_id").alias("a"), F.greatest(f"{a}.set_id", f"{b}.set_id").alias("b")).distinct()


def mixed_buckets(members: DataFrame, roots: DataFrame, sets: Sets) -> DataFrame:
    """(bucket, root, main, outsiders, set) of every set in a bucket with several components.

    ``main`` is the bucket's largest component, ``outsiders`` counts the sets outside it.
    """
    rooted = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    parts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("held")).groupBy("bucket")
    mixed = (parts.agg(F.count("*").alias("parts"), F.sum("held").alias("all"), F.max(F.struct("held", "root")).alias("largest")).where("parts > 1")
             .select("bucket", F.col("largest.root").alias("main"), (F.col("all") - F.col("largest.held")).alias("outsiders")))
    ones = F.aggregate("bits", F.lit(0), lambda total, x: total + F.bit_count(x))
    return (rooted.join(mixed, "bucket").join(sets.table.select("set_id", "bits", ones.alias("ones")), "set_id")
            .select("bucket", "root", "main", "outsiders", F.struct("set_id", "n", "ones", "bits").alias("set")))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the smallest doc_id it is linked to, over any number of links.

    Null, empty and wordless texts have no shingles and are linked with nothing.
    """
    sketches = store(documents.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    roots = similar_sets(documents, sketches)
    first = sketches.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    rooted = store(rooted, "rooted-sets")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(smallest, "root").select("set_id", "component_id")
    return (sketches.select("doc_id", "n", "set_id").join(component, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
