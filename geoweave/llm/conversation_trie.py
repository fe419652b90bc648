"""A prefix trie over conversations, by block hashing.

Conversations that begin with the same turns share those nodes, so training on
the trie reads a shared beginning once.  Conversations are cut into blocks of
BLOCK turns.  The digest of everything up to a block's end tells which block a
conversation goes through, so equal blocks below the same parent are one group
whatever the number of conversations.  A group without siblings is a chain: its
turns are nodes as they stand.  Only blocks that have siblings are looked at
turn by turn, once per distinct block, to find where they part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.tables import small_side, store

# Turns of one block.
BLOCK = 8
# A node with more children hands its number to them apart from the others.
BUSY = 1000
# Ids of conversations that end in one node are joined to texts of so many numbers' range first.
ID_RANGE = 10_000

ROOT = bytes(16)


def list_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of every conversation in their order, each as a digest and its length.

    ``rows`` holds conv_id, turn, role and text.  Null turns come first; turns
    with equal numbers are ordered by their digests.  Null roles and texts
    count as empty.  Texts don't leave the scan, so a conversation takes few
    bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)), 1, 16)
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars")))).alias("t"))
    return turns.select("conv_id", F.transform("t", lambda x: F.struct(x["key"].alias("key"), x["chars"].alias("chars"))).alias("turns"))


BLOCKS = "conv_id bigint, level bigint, parent binary, nodes array<struct<id: binary, chars: bigint>>, ends boolean"


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's blocks.  A node's id is the digest of all turns up to it; the last block, perhaps empty, ends there."""
    schema = pa.schema([("conv_id", pa.int64()), ("level", pa.int64()), ("parent", pa.binary()),
                        ("nodes", pa.list_(pa.struct([("id", pa.binary()), ("chars", pa.int64())]))), ("ends", pa.bool_())])
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            parent = ROOT
            for level in range(len(turns) // BLOCK + 1):
                state, nodes = hashlib.sha256(parent), []
                for turn in turns[level * BLOCK:(level + 1) * BLOCK]:
                    state.update(turn["key"])
                    nodes.append({"id": state.digest()[:16], "chars": turn["chars"]})
                rows.append({"conv_id": conv_id, "level": level, "parent": parent, "nodes": nodes, "ends": len(nodes) < BLOCK})
                parent = nodes[-1]["id"] if nodes else parent
        yield pa.RecordBatch.from_pylist(rows, schema)


def find_nodes(blocks: DataFrame) -> DataFrame:
    """(id, depth, parent, conv_id, n_convs, chars) of every node but the root."""
    last = F.coalesce(F.try_element_at("nodes", F.lit(-1))["id"], F.col("parent"))
    groups = (blocks.where(F.size("nodes") > 0).groupBy("parent", last.alias("last"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("level").alias("level"), F.any_value("nodes").alias("nodes")))
    groups = store(groups, "turn-blocks")
    siblings = groups.groupBy("parent").agg(F.count("*").alias("siblings"), F.min("last").alias("last"))
    turns = lambda df: (df.select("parent", "conv_id", "n_convs", "level", "nodes", F.posexplode("nodes").alias("at", "node"))
                        .select("node.id", (F.col("level") * BLOCK + F.col("at") + 1).alias("depth"), F.when(F.col("at") == 0, F.col("parent")).otherwise(F.expr("nodes[at - 1].id")).alias("parent"),
                                "conv_id", "n_convs", "node.chars"))
    single = siblings.where("siblings = 1").select("parent", "last")
    chains = turns(groups.join(single, ["parent", "last"]))
    parted = turns(groups.join(single, ["parent", "last"], "left_anti"))
    merged = parted.groupBy("id").agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("chars").alias("chars"))
    return chains.unionByName(merged)


def hash_ends(ends: DataFrame) -> DataFrame:
    """(id, ends_sha256): a digest of the sorted ids of the conversations that end in each node.

    Ids are first joined in ranges of ID_RANGE numbers; then a task reads the
    ranges of a node in order and holds one at a time, however many there are.
    """
    ranges = (ends.groupBy("id", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for i, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                if i == node:
                    state.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = i, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["id", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()], pa.string())], ["id", "ends_sha256"])

    return ranges.repartition("id").sortWithinPartitions("id", "range").select("id", "ids").mapInArrow(hashed, "id binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``conversations`` holds conv_id (long, unique, not null) and turns as
    ``list_turns`` gives them; null turns count as none.  Columns: conv_id, the
    smallest id of the conversations that begin so; depth, in turns;
    parent_conv_id, the conv_id of the beginning one turn shorter; n_convs;
    n_children; n_leaves, the conversations below that no other continues;
    saved_tokens, the characters that needn't be read again in it and below;
    ends_sha256, over the sorted ids of those that end here.  An empty table
    has no nodes.

    Sums over all that lies below a node need no walk through the tree.  A
    node belongs to the conversation it is named for, and those of one
    conversation are the end of its path.  So each distinct conversation adds
    up its own nodes from its end backwards and gives every node on its path
    what lies at or below it.
    """
    turnless = F.array().cast("array<struct<key: binary, chars: bigint>>")
    blocks = store(conversations.select("conv_id", F.coalesce("turns", turnless).alias("turns")).mapInArrow(cut_blocks, BLOCKS), "conversation-blocks")
    everyone = blocks.where("level = 0").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = everyone.select(F.lit(ROOT).alias("id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = store(find_nodes(blocks).unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "id", "left").fillna(0, ["n_children"]), "trie-nodes")

    # The first of the conversations with equal turns stands for all of them.
    ends = blocks.where("ends").select("conv_id", F.coalesce(F.try_element_at("nodes", F.lit(-1))["id"], F.col("parent")).alias("id"))
    firsts = ends.groupBy("id").agg(F.min("conv_id").alias("conv_id")).select("conv_id")
    path = blocks.join(firsts, "conv_id").select("conv_id", F.posexplode("nodes").alias("at", "node"), "level").select("conv_id", (F.col("level") * BLOCK + F.col("at") + 1).alias("depth"), "node.id")
    path = path.union(firsts.select("conv_id", F.lit(0).cast("long"), F.lit(ROOT)))
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    # From the end of each path back to the root.
    back = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = (path.join(own, ["conv_id", "depth"], "left").select("id", F.sum("saved").over(back).alias("saved"), F.first("leaf").over(back).alias("leaf"))
             .groupBy("id").agg(F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")))

    named = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = small_side(store(named.where(F.col("n_children") > BUSY).select("parent", F.col("parent_conv_id").alias("busy_conv_id")), "busy-nodes"))
    told = nodes.join(busy, "parent", "left")
    rest = told.where("busy_conv_id is null").join(named.where(F.col("n_children") <= BUSY).drop("n_children"), "parent", "left")
    whole = told.where("busy_conv_id is not null").withColumn("parent_conv_id", F.col("busy_conv_id")).unionByName(rest)
    return (whole.join(below, "id").join(hash_ends(ends), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
