"""How far the wording of each source departs from that of other sources and of its language.

Which terms of a language are frequent enough to compare is found by iceberg
prefix refinement.  The first level counts, for every short prefix, the
documents that hold a term beginning with it.  A prefix in too few documents
can't begin a term that is in enough, so its terms are discarded, and the next
level counts longer prefixes of the terms that are left, until only complete
terms remain.  Then these are counted.  Rare words, most of a vocabulary, never
get that far.

Prefixes are counted by a hash, and tasks learn which were kept from a bitmap of
fixed size.  Two prefixes that fall together can only keep a term too long; the
last count, of the terms themselves, is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.tables import store
from geoweave.llm.words import limit_batches

# Least number of a language's documents that hold a term worth comparing.
LEAST_DOCUMENTS = 30
# Bytes of the prefixes of the first level; each further level doubles them.
FIRST_PREFIX = 6
# Base-2 logarithm of the bits that tell which prefixes a level kept.
BITMAP = 24
# Prefixes that a task holds before it hands their counts on.
HELD = 1_000_000
# Added to every count, so that a term which a source lacks has a share too.
SMOOTHING = 5
SCALE = 1_000_000_000
MOST_TERMS = 50

# What each byte of a text becomes: A-Z lower case, other letters and all bytes
# beyond ASCII themselves, anything else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# One document: its distinct terms, each with a space after it, and the number of times it has each, as 64-bit integers.
TERMS = "lang string, source string, terms binary, counts binary"


def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct terms with their number of occurrences."""
    for batch in batches:
        found = [Counter(text.as_py().translate(LETTERS).split()) for text in batch.column("text")]
        columns = [b"".join(t + b" " for t in terms) for terms in found], [np.fromiter(terms.values(), np.int64, len(terms)).tobytes() for terms in found]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("source"), *(pa.array(c, pa.binary()) for c in columns)], ["lang", "source", "terms", "counts"])


class Terms:
    """The terms of a batch of documents, one after another."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        texts = batch.column("terms").to_pylist()
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.flatnonzero(self.bytes == 32)
        self.starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        self.sizes = ends - self.starts
        self.owners = np.searchsorted(np.cumsum(list(map(len, texts))), self.starts, "right")
        self.langs = pd.util.hash_array(np.array([*batch.column("lang").to_pylist(), None], object)[:-1])

    def prefixes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of the terms numbered ``at``, which are as long at least, and of their language."""
        mixed = self.langs[self.owners[at]]
        for i in range(length):
            mixed = (mixed ^ self.bytes[self.starts[at] + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def left(self, levels: dict[int, np.ndarray]) -> np.ndarray:
        """Numbers of the terms that no level discards."""
        alive = np.arange(len(self.sizes))
        for length, kept in levels.items():
            reached = self.sizes[alive] >= length
            bits = self.prefixes(alive[reached], length) >> np.uint64(64 - BITMAP)
            reached[reached] = (kept[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)) == 0
            alive = alive[~reached]
        return alive

    def table(self, at: np.ndarray) -> pa.Table:
        """(lang, source, term, n) of the terms numbered ``at``."""
        whole = pa.BinaryArray.from_buffers(pa.binary(), 2 * len(self.starts), [None, pa.py_buffer(np.append(np.stack([self.starts, self.starts + self.sizes], 1), len(self.bytes)).astype(np.int32)), pa.py_buffer(self.bytes)])
        counts = np.frombuffer(b"".join(self.batch.column("counts").to_pylist()), np.int64)
        owners = pa.array(self.owners[at])
        return pa.table({"lang": self.batch.column("lang").take(owners), "source": self.batch.column("source").take(owners),
                         "term": whole.take(pa.array(2 * at)), "n": counts[at]})


def count_prefixes(length: int, levels: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(prefix, documents, longest) of the terms left: documents that hold a prefix of ``length`` bytes, and the longest such term."""
    def merged(held: list[np.ndarray]) -> pa.RecordBatch:
        prefix, documents, longest = np.concatenate(held, axis=1)
        order = np.argsort(prefix)
        first = np.flatnonzero(np.diff(prefix[order], prepend=~prefix[order[:1]]))
        columns = [prefix[order[first]], np.add.reduceat(documents[order], first), np.maximum.reduceat(longest[order], first)]
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["prefix", "documents", "longest"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for terms in map(Terms, batches):
            alive = terms.left(levels)
            alive = alive[terms.sizes[alive] >= length]
            if not len(alive):
                continue
            prefixes, sizes = terms.prefixes(alive, length), terms.sizes[alive].astype(np.uint64)
            # A document counts once for a prefix, however many of its terms begin with it.
            order = np.lexsort((prefixes, terms.owners[alive]))
            prefixes, owners, sizes = prefixes[order], terms.owners[alive][order], sizes[order]
            first = np.flatnonzero((np.diff(prefixes, prepend=~prefixes[:1]) != 0) | (np.diff(owners, prepend=-1) != 0))
            held.append(np.stack([prefixes[first], np.ones(len(first), np.uint64), np.maximum.reduceat(sizes, first)]))
            if sum(h.shape[1] for h in held) > HELD:
                yield merged(held)
                held = []
        if held:
            yield merged(held)

    return counted


def refine(terms: DataFrame, least: int) -> dict[int, np.ndarray]:
    """A bitmap of the kept prefixes of each level, by their length."""
    levels: dict[int, np.ndarray] = {}
    length = FIRST_PREFIX
    while True:
        counts = terms.select("lang", "terms").mapInArrow(count_prefixes(length, levels), "prefix long, documents long, longest long")
        kept = counts.groupBy("prefix").agg(F.sum("documents").alias("documents"), F.max("longest").alias("longest")).where(F.col("documents") >= least)
        # At most one row for each 64 bits, whatever the vocabulary.
        bit = F.shiftrightunsigned("prefix", 64 - BITMAP)
        words = (kept.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(prefix, {64 - BITMAP}) & 63 as int))")).alias("bits"), F.max("longest").alias("longest"))
                 .toPandas())
        levels[length] = np.zeros(1 << BITMAP - 6, np.uint64)
        levels[length][words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
        if words.empty or words["longest"].max() <= length:
            return levels
        length *= 2


def count_left(levels: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, source, term, documents, n) of the terms that no level discards, added up over many documents."""
    def merged(held: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("n", "count"), ("n", "sum")])
        return sums.rename_columns({"n_count": "documents", "n_sum": "n"}).select(["lang", "source", "term", "documents", "n"]).to_batches()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for terms in map(Terms, batches):
            held.append(terms.table(terms.left(levels)))
            if sum(map(len, held)) > HELD:
                yield from merged(held)
                held = []
        if held:
            yield from merged(held)

    return counted


def count_frequent(terms: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term, lang_n, found): every term in at least ``least`` documents of its language.

    ``terms`` holds one row per document, as ``list_terms`` returns it.
    ``lang_n`` counts a term's occurrences, ``found`` maps sources to theirs.
    """
    counts = terms.mapInArrow(count_left(refine(terms, least)), "lang string, source string, term binary, documents long, n long")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    return (by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("found"))
            .where(F.col("documents") >= least).select("lang", "term", "lang_n", F.map_from_entries("found").alias("found")))


def share(n: str, total: str, terms: str) -> str:
    """A term's smoothed share of all occurrences, as a whole number of billionths; exact at any size."""
    return f"1 + ({SCALE} * (cast({n} as decimal(20, 0)) + {SMOOTHING})) div ({total} + {SMOOTHING} * {terms})"


def audit_sources(documents: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    ``documents`` holds text, lang and source; nulls count as empty, and every
    row is a document, repeated ones too.  Part ``pair`` has a row for each
    other source of the language, farthest first: the summed differences
    between the two sources' shares of all frequent terms.  Part ``term`` has
    the MOST_TERMS terms of the source whose share most exceeds the one in the
    whole language.  Ties rank by item.  A source without frequent terms has
    pairs but no terms; an empty table gives no rows.
    """
    limit_batches()
    plain = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    terms = store(plain.mapInArrow(list_terms, TERMS), "document-terms")
    frequent = store(count_frequent(terms), "frequent-terms")

    totals = frequent.select("lang", F.explode("found").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = frequent.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = store(terms.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total"]), "sources")

    # Every source gives every frequent term of its language a share.
    shares = store(frequent.join(sources, "lang").selectExpr(
        "lang", "source", "cast(term as string) as item", "found[source] as n", f"{share('coalesce(found[source], 0)', 'total', 'terms')} as p",
        f"{share('lang_n', 'lang_total', 'terms')} as q"), "term-shares")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = (shares.where("n > 0 and p > q").select("lang", "source", "item", (F.col("p") - F.col("q")).alias("value"))
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_TERMS))

    other = shares.select("lang", F.col("source").alias("other"), "item", F.col("p").alias("other_p"))
    apart = (shares.join(other, ["lang", "item"]).where("source < other").groupBy("lang", "source", "other")
             .agg(F.sum(F.abs(F.col("p") - F.col("other_p"))).alias("value")))
    both = apart.union(apart.select("lang", "other", "source", "value")).withColumnRenamed("other", "item")
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
             .join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
             .withColumn("rank", F.row_number().over(order)))
    row = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return row(pairs, "pair").union(row(top, "term"))


# The same by plain counting.
SOURCE_DIVERGENCE_SQL = rf"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
k AS (SELECT lang, term FROM w GROUP BY lang, term HAVING count(DISTINCT id) >= {LEAST_DOCUMENTS}),
c AS (SELECT lang, source, term, count(*) AS n FROM w JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce((SELECT sum(n) FROM c WHERE c.lang = x.lang AND c.source = x.source), 0)::HUGEINT AS total,
             (SELECT count(*) FROM k WHERE k.lang = x.lang) AS v FROM (SELECT DISTINCT lang, source FROM d) x),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, 1 + {SCALE}::HUGEINT * (coalesce(c.n, 0) + {SMOOTHING}) // (total + {SMOOTHING} * v) AS p
      FROM g JOIN k USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
l AS (SELECT lang, k.term, 1 + {SCALE}::HUGEINT * (sum(n) + {SMOOTHING}) // ((SELECT sum(total) FROM g WHERE g.lang = p.lang) + {SMOOTHING} * (SELECT count(*) FROM k WHERE k.lang = p.lang)) AS q
      FROM p JOIN k USING (lang, term) GROUP BY lang, k.term),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
             coalesce((SELECT sum(abs(x.p - y.p)) FROM p x JOIN p y USING (lang, term) WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      UNION ALL
      SELECT p.lang, source, 'term', p.term, p - q FROM p JOIN l USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM r)
WHERE part = 'pair' OR rank <= {MOST_TERMS}
"""
