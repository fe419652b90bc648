"""Approximate nearest neighbours by inner product, from balanced posting lists.

A bounded sample is halved again and again along the direction that parts it
best; the means of the equal parts are the centroids of the lists.  Every vector
goes to the list of its nearest centroid, and one near a boundary is found through
the lists beyond it too.  The centroids form a graph that every task holds in memory.
A search walks it from a few entries to the nearest centroid, looks around among
those hardly farther away, and reads only their lists.  Where data have
clusters, these are few; where they have none, they are many, since less would
lose neighbours.

Vectors with the largest inner product are the nearest ones once each has one
more component that brings all to the same length.  Equal vectors count as one
throughout, so copies cost nothing.  Each task has a share of every list and a
large group of queries.  So a vector is sent to one task for each such group, and a
query to as many as there are shares, whether data have clusters or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.tables import store
from geoweave.llm.top_k import HELD_QUERIES, BestFound, deal
from geoweave.llm.words import limit_batches

# Vectors that centroids are fitted on, at most about; and of these to each centroid.
SAMPLE, PER_LIST = 32_768, 64
# Lists that are neighbours by the way they were parted are read together.
LISTS_READ = 16
# A vector is also found through lists whose centroid is farther by no more than this, and through so many lists at most.
BOUNDARY, COPIES = 1.02, 3
# A search reads lists whose centroid is farther than the nearest by no more than this, and so many lists at least.
REACH, LEAST_LISTS = 1.18, 8
# A walk on the graph of centroids looks at least this far around.
WALK = 1.08
# Links of each centroid to its nearest ones and to any others; entries of a search.
NEAR_LINKS, FAR_LINKS, ENTRIES = 12, 4, 8
# Vectors that a task puts into lists at a time, and queries that read a list at a time.
BLOCK, QUERY_BLOCK = 32_768, 1024
# Fewer vectors than this are no share of their own.
LEAST_SHARE = 4096
# Points that walk the graph at a time; each may meet most centroids.
WALKERS = 64
# Python gets so much at a time; a row may be a whole block.
BATCH_BYTES = 64 << 20


class ListGraph:
    """Centroids of posting lists, linked to each other."""

    def __init__(self, sample: np.ndarray, longest: float):
        """``sample`` holds vectors as rows, ``longest`` the length that all are brought to."""
        self.longest, self.width = longest, sample.shape[1]
        self.centroids = np.array(self._halve(self.lengthen(sample))) if len(sample) else np.zeros((0, self.width + 1))
        n, draw = len(self.centroids), np.random.default_rng(11)
        self.links = np.zeros((n, min(n, NEAR_LINKS) + FAR_LINKS), np.int64)
        for i in range(n):
            apart = ((self.centroids - self.centroids[i]) ** 2).sum(axis=1)
            near = np.argsort(apart, kind="stable")[:NEAR_LINKS]
            self.links[i] = np.concatenate([near, draw.integers(0, n, FAR_LINKS)])
        # Links lead both ways around a ring, so no centroid is out of reach.
        self.links = np.column_stack([self.links, (np.arange(n) + 1) % max(n, 1), (np.arange(n) - 1) % max(n, 1)])

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the longest length."""
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))])

    def stretch(self, queries: np.ndarray) -> np.ndarray:
        """Queries brought to the same length by a factor, which doesn't change whom they find."""
        return np.column_stack([queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None], np.zeros(len(queries))])

    def _halve(self, points: np.ndarray) -> list[np.ndarray]:
        if len(points) <= PER_LIST:
            return [points.mean(axis=0)]
        middle = points.mean(axis=0)
        axis = points[((points - middle) ** 2).sum(axis=1).argmax()] - middle
        for _ in range(4):
            axis = (points - middle).T @ ((points - middle) @ axis)
            axis /= np.linalg.norm(axis) or 1
        order = np.argsort(points @ axis, kind="stable")
        half = len(points) // 2
        return self._halve(points[order[:half]]) + self._halve(points[order[half:]])

    def search(self, points: np.ndarray, reach: float) -> np.ndarray:
        """Distance of each point to the centroids that a walk on the graph reached; infinite for others.

        The walk goes on from centroids that are farther than the nearest so far by a factor of ``reach`` at most.
        """
        return np.concatenate([self._walk(points[i:i + WALKERS], reach) for i in range(0, max(len(points), 1), WALKERS)])

    def _walk(self, points: np.ndarray, reach: float) -> np.ndarray:
        n = len(self.centroids)
        found = np.full((len(points), n), np.inf)
        expanded = np.zeros(found.shape, bool)
        at = np.arange(len(points)).repeat(min(n, ENTRIES)), np.tile(np.linspace(0, n - 1, min(n, ENTRIES)).astype(np.int64), len(points))
        while len(at[0]):
            found[at] = np.sqrt(((points[at[0]] - self.centroids[at[1]]) ** 2).sum(axis=1))
            within = (found <= found.min(axis=1, keepdims=True) * reach) & ~expanded
            expanded |= within
            rows, nodes = np.nonzero(within)
            new = np.zeros(found.shape, bool)
            new[rows[:, None], self.links[nodes]] = True
            at = np.nonzero(new & np.isinf(found))
        return found


def rows_of(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which add nothing to a product."""
    out = np.zeros((len(vectors), width or max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """(rep, vector, ids): every distinct vector with the smallest of its ids, and the first ``ids`` of them."""
    order = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("at", F.row_number().over(order)).where(F.col("at") <= ids)
    return first.groupBy("vector").agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids"))


def fit(vectors: DataFrame) -> ListGraph:
    """Lists for ``vectors`` (rep, vector), fitted on about SAMPLE of them chosen by a hash."""
    longest, width, count = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))), F.max(F.size("vector")), F.count("*")).first()
    share = min(1.0, SAMPLE / max(count, 1))
    sample = vectors.where(F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) < int(share * (1 << 20))).orderBy("rep").select("vector").toPandas()["vector"]
    return ListGraph(rows_of(sample, width or 1), float(longest or 0) ** 0.5)


class ListSearch(BestFound):
    """Queries that read the lists they ask for."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, asked: np.ndarray, k: int, graph: ListGraph):
        """``asked`` has the lists of each query as packed bits."""
        super().__init__(ids, queries, k)
        self.asked, self.graph = asked, graph

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Put a block of vectors into lists and let every query read those that it asks for."""
        apart = self.graph.search(self.graph.lengthen(vectors), max(BOUNDARY, WALK))
        places = np.argsort(apart, axis=1, kind="stable")[:, :COPIES]
        distances = np.take_along_axis(apart, places, axis=1)
        near, part = distances <= distances[:, :1] * BOUNDARY, places[:, 0] // LISTS_READ
        for lists in np.unique(part):
            members = np.flatnonzero(part == lists)
            through = np.zeros(apart.shape[1], bool)
            through[places[members][near[members]]] = True
            readers = np.flatnonzero((self.asked & np.packbits(through)).any(axis=1))
            for start in range(0, len(readers), QUERY_BLOCK):
                self._read(readers[start:start + QUERY_BLOCK], ids[members], vectors[members])

    def _read(self, readers: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        queries, least = self.queries[readers], self.scores[readers, -1]
        scores = queries @ vectors.T
        new = np.flatnonzero(np.isinf(least))
        if len(new) and len(ids) > self.k:
            least[new] = np.partition(scores[new], len(ids) - self.k, axis=1)[:, len(ids) - self.k]
        # A product of matrices rounds by the place of a row in them; what counts is summed anew, always in the same order.
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        rows, at = np.nonzero(scores >= (least - slack)[:, None])
        self.keep(readers[rows], ids[at], np.einsum("ij,ij->i", queries[rows], vectors[at]))


def with_lists(queries: DataFrame, graph: ListGraph) -> DataFrame:
    """Queries (id, vector) with the lists to search for each, as packed bits in ``asked``."""
    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = graph.search(graph.stretch(rows_of(batch["vector"], graph.width)), max(REACH, WALK))
            order = apart.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
            asked = (apart <= apart.min(axis=1, keepdims=True) * REACH) | (order < LEAST_LISTS)
            yield batch.assign(asked=[bits.tobytes() for bits in np.packbits(asked, axis=1)])

    return queries.mapInPandas(chosen, f"id long, vector {queries.schema['vector'].dataType.simpleString()}, asked binary")


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): about the ``k`` vectors with the largest inner product with each query.

    Both tables hold id (long) and vector (array of float or double), and every
    query is one of the vectors, which doesn't find itself.  Rows with a null
    id take no part, nor do vectors that are null, empty, all zero, or have a
    null or non-finite component.  Equal scores rank by the smaller id; of
    fewer than ``k`` other vectors, all that were found are returned.
    """
    kinds = {df.schema["vector"].dataType.simpleString() for df in (queries, vectors)}
    # Single floats stay as they are, at half the room.
    kind = "array<float>" if kinds == {"array<float>"} else "array<double>"
    usable = lambda df: df.select("id", F.col("vector").cast(kind).alias("vector")).where(
        "id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    limit_batches()
    vectors.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    vectors, queries = usable(vectors), usable(queries)
    # A query may find itself among k + 1.
    known = store(distinct_vectors(vectors, k + 1), "distinct-vectors")
    asked = store(queries.groupBy("vector").agg(F.min("id").alias("rep")), "distinct-queries")
    graph = fit(known)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries come first; then vectors are gathered to blocks that they search."""
        ids, rows, asks, best = [], [], [], None
        for batch in batches:
            for searched, part in batch.groupby("searched"):
                if searched and best is None:
                    if not ids:
                        return
                    asked = np.frombuffer(b"".join(asks), np.uint8).reshape(len(asks), -1)
                    best, ids, rows, asks = ListSearch(np.concatenate(ids), np.concatenate(rows), asked, k + 1, graph), [], [], []
                ids.append(part["id"].to_numpy())
                rows.append(rows_of(part["vector"], graph.width))
                if best is None:
                    asks.extend(part["asked"])
                elif sum(map(len, ids)) >= BLOCK:
                    best.meet(np.concatenate(ids), np.concatenate(rows))
                    ids, rows = [], []
        if best is not None:
            if ids:
                best.meet(np.concatenate(ids), np.concatenate(rows))
            yield best.rows()

    groups = asked.count() // HELD_QUERIES + 1
    shares = min(known.count() // LEAST_SHARE + 1, vectors.sparkSession.sparkContext.defaultParallelism)
    cells = deal(with_lists(asked.select(F.col("rep").alias("id"), "vector"), graph), known.select(F.col("rep").alias("id"), "vector"), groups, shares)
    found = cells.mapInPandas(search, "query_id long, id long, score double").toDF("asked", "rep", "score")
    best = lambda by: Window.partitionBy(by).orderBy(F.desc("score"), "rep")
    found = found.withColumn("at", F.row_number().over(best("asked"))).where(F.col("at") <= k + 1)
    listed = found.join(known.select("rep", "ids"), "rep").groupBy("asked").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    answers = (asked.withColumnRenamed("rep", "asked").join(listed, "asked").select("vector", F.expr(f"""slice(array_sort(
        flatten(transform(found, f -> transform(f.ids, i -> struct(-f.score as less, i as id))))), 1, {k + 1})""").alias("found")))
    told = queries.select(F.col("id").alias("query_id"), "vector").join(answers, "vector")
    return (told.select("query_id", F.posexplode(F.expr(f"slice(filter(found, f -> f.id <> query_id), 1, {k})")).alias("at", "f"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "f.id", (-F.col("f.less")).alias("score")))
