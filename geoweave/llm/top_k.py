"""Exact top-k search by inner product: sorted lists rule vectors out, the rest are scored in full.

Each dimension has the vectors in the order of their component, which for a
negative query component is read from the other end.  All lists are read to
the same depth.  What has been read gives every vector an upper bound of its
score, since an unread component is no better than the last one read.  Vectors
whose bound can't reach the k-th best score found so far drop out; the whole
vectors of those left are read and their scores are final.

A task holds a large group of queries and the best that each has found, while
its share of the vectors passes by in blocks.  So the tables are dealt out a few
times only, and what a task holds doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors whose lists are sorted together, and queries that are compared with them at a time.
BLOCK, QUERY_BLOCK = 4096, 256
# Queries that a task holds at most, about.
HELD_QUERIES = 131_072
# Shares of the vectors for each core.
SHARES = 4
# Part of the lists that is read.
DEPTH = 0.5
# Of more vectors left than this part, whole blocks are scored at once.
FEW = 0.05
# Whole numbers up to here are exact as single floats.
EXACT = 1 << 24


def matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which add nothing to a product."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class BestFound:
    """The ``k`` best vectors that each of a group of queries has found so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        # Places that nothing was found for have the lowest score.
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)

    def keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Let the queries in ``rows`` of the group keep these finds if they are among their best."""
        met = np.unique(rows)
        held, place = np.nonzero(self.scores[met] > -np.inf)
        held = met[held]
        rows, ids, scores = np.concatenate([held, rows]), np.concatenate([self.found[held, place], ids]), np.concatenate([self.scores[held, place], scores])
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < self.k
        self.scores[rows[best], rank[best]], self.found[rows[best], rank[best]] = scores[best], ids[best]

    def rows(self) -> pd.DataFrame:
        at, place = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame({"query_id": self.ids[at], "id": self.found[at, place], "score": self.scores[at, place]})


class ListReader(BestFound):
    """Queries that read sorted lists of the components of the vectors they meet."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        super().__init__(ids, queries, k)
        self.signs = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        self.largest, self.whole = np.abs(queries).max(initial=0), bool((queries == np.floor(queries)).all())

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let every query search a block of vectors; it doesn't find its own id."""
        n, lists = len(ids), np.sort(vectors, axis=0)
        read = int(np.ceil(DEPTH * n))
        # An unread component counts as the last one read from its end.
        bounds = np.hstack([np.maximum(vectors, lists[n - read]), np.minimum(vectors, lists[read - 1])]).T
        most = vectors.shape[1] * self.largest * np.abs(vectors).max()
        exact = self.whole and most < EXACT and bool((vectors == np.floor(vectors)).all())
        kind, slack = (np.float32, 0) if exact else (np.float64, most * 1e-12)
        bounds, own = bounds.astype(kind), np.isin(self.ids, ids)
        for start in range(0, len(self.ids), QUERY_BLOCK):
            part = slice(start, start + QUERY_BLOCK)
            upper = self.signs[part].astype(kind) @ bounds
            for row in np.flatnonzero(own[part]):
                upper[row, ids == self.ids[start + row]] = -np.inf
            least = self.scores[part, -1].copy()
            new = np.flatnonzero(np.isinf(least))
            if len(new) and n > self.k:
                # The scores of any k vectors are a start; those with the highest bounds are a good one.
                first = np.argpartition(upper[new], n - self.k, axis=1)[:, n - self.k:]
                scores = np.einsum("qkd,qd->qk", vectors[first], self.queries[start + new])
                scores[np.isinf(np.take_along_axis(upper[new], first, axis=1))] = -np.inf
                least[new] = scores.min(axis=1)
            least = np.maximum(least - slack, np.finfo(kind).min).astype(kind)
            rows, at = np.divmod(np.flatnonzero(upper >= least[:, None]), n)
            if len(rows) > FEW * upper.size:
                scores = (self.queries[part] @ vectors.T)[rows, at]
            else:
                scores = np.einsum("ij,ij->i", self.queries[start + rows], vectors[at])
            better = scores >= least[rows]
            self.keep(start + rows[better], ids[at[better]], scores[better])


def deal(queries: DataFrame, vectors: DataFrame, groups: int, shares: int) -> DataFrame:
    """Both tables dealt to one task for each group of queries and share of the vectors, queries first.

    Tables have a unique id and may have columns of their own; ``searched`` marks the vectors.
    """
    def dealt(rows: DataFrame, own: int, others: int, cell: str, searched: bool) -> DataFrame:
        return (rows.select("*", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
                .select(F.expr(cell).cast("int").alias("cell"), F.lit(searched).alias("searched"), *rows.columns))

    return (dealt(queries, groups, shares, f"own * {shares} + other", False)
            .unionByName(dealt(vectors, shares, groups, f"other * {shares} + own", True), allowMissingColumns=True)
            .repartitionById(groups * shares, "cell").sortWithinPartitions("cell", "searched"))


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the highest inner product with each query.

    Both tables hold id (long) and vector (array<double>).  Rows with a null id
    or vector, or with a null or non-finite component, take no part; a query
    never finds its own id.  Equal scores rank by the smaller id; a query with
    fewer than ``k`` candidates gets them all.  Whole-number vectors have exact
    scores while these stay under 2^53.
    """
    usable = lambda df: df.select("id", "vector").where(
        "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors, queries = usable(vectors), usable(queries)
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked, asked_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked_width or 0, 1)
    groups, shares = asked // HELD_QUERIES + 1, min(count // BLOCK + 1, SHARES * vectors.sparkSession.sparkContext.defaultParallelism)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries come first; then vectors are gathered to blocks that they search."""
        ids, rows, best = [], [], None
        gathered = lambda: (np.concatenate(ids), np.concatenate(rows))
        for batch in batches:
            for searched, part in batch.groupby("searched"):
                if searched and best is None:
                    if not ids:
                        return
                    best, ids, rows = ListReader(*gathered(), k), [], []
                ids.append(part["id"].to_numpy())
                rows.append(matrix(part["vector"], width))
                if best is not None and sum(map(len, ids)) >= BLOCK:
                    best.meet(*gathered())
                    ids, rows = [], []
        if best is not None:
            if ids:
                best.meet(*gathered())
            yield best.rows()

    best = deal(queries, vectors, groups, shares).mapInPandas(nearest, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
