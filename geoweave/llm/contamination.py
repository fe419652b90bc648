"""Benchmark passages in training documents, found with a positional inverted index.

Every passage is a run of words of a benchmark item, a window.  Of its words,
the one that is rarest in the corpus must stand wherever the window does.  So
only the rarest words of all windows are indexed: a posting is a document, a
position and the words around it.  From each posting of its rarest word, a
window is followed through its other words, rarest first, each at its own
distance.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.tables import small_side, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of ASCII characters other than letters and digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10


def split_words(text: Column) -> Column:
    """array<string>: the words as they are written; null has none."""
    return F.coalesce(F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != ""), F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """array<string>: the words of a text, A-Z in lower case."""
    return split_words(F.translate(text, UPPER, LOWER))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(item_id, window): every run of ``size`` words of an item, once; a shorter item is one window."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = F.expr(f"transform(sequence(1, greatest(size(words) - {size - 1}, 1)), i -> slice(words, i, {size}))")
    return split.select("item_id", F.explode(runs).alias("window")).distinct()


def document_key(documents: DataFrame) -> DataFrame:
    """Rows that share a doc_id but not their text are told apart by a fingerprint of the text."""
    return documents.select("doc_id", F.xxhash64("text").alias("print"), "text")


def find_passages(documents: DataFrame, items: DataFrame, size: int = WINDOW, near: bool = False) -> DataFrame:
    """(doc_id, print, start, length, item_id, exact): where windows of ``items`` stand in ``documents``.

    ``start`` is the position of the first word, from 0.  With ``near``, also
    the places (``exact`` false) where all words of a window stand, in any
    order, within ``size`` - 1 words of its rarest one.  Null and wordless
    texts match nothing.
    """
    windows = store(item_windows(items, size), "windows")
    distinct = windows.select("window").distinct()
    terms = small_side(store(distinct.select(F.explode("window").alias("term")).distinct(), "terms"))
    split = document_key(documents).select("doc_id", "print", words(F.col("text")).alias("words"))
    counts = split.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").count()

    # A window with a word that the corpus lacks can't occur: the join drops one of its words.
    ranked = (distinct.select("window", F.posexplode("window").alias("place", "term")).join(counts, "term")
              .groupBy("window").agg(F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("rarest"))
              .where(F.size("rarest") == F.size("window")))
    ranked = store(ranked.withColumn("term", F.col("rarest")[0]["term"]), "ranked-windows")
    indexed = small_side(store(ranked.select("term").distinct(), "indexed-terms"))
    around = F.expr(f"slice(words, greatest(position - {size - 1}, 0) + 1, {2 * size - 1})")
    postings = store(split.select("*", F.posexplode("words").alias("position", "term")).join(indexed, "term")
                     .select("term", "doc_id", "print", "position", around.alias("around")), "postings")

    found = (postings.join(ranked, "term")
             .withColumn("first", F.col("rarest")[0]["place"])
             .withColumn("start", F.col("position") - F.col("first"))
             .withColumn("here", F.least("position", F.lit(size - 1)))
             .withColumn("exact", F.expr("coalesce(start >= 0 and forall(rarest, w -> get(around, here + w.place - first) <=> w.term), false)")))
    kept = F.col("exact") | (F.size(F.array_except("window", "around")) == 0) if near else F.col("exact")
    return (found.where(kept).join(windows, "window")
            .select("doc_id", "print", F.when(F.col("exact"), F.col("start")).otherwise(F.col("position")).alias("start"),
                    F.size("window").alias("length"), "item_id", "exact"))


def contaminated_documents(documents: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, print, n_words, n_hit, items) of every document.

    ``n_hit`` counts the words inside any exact passage, ``items`` are the ids
    of the items found, in the order of their text.
    """
    hits = (find_passages(documents, items, size).groupBy("doc_id", "print")
            .agg(F.collect_set(F.struct("start", "length")).alias("passages"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .withColumn("n_hit", F.expr("size(array_distinct(flatten(transform(passages, p -> sequence(p.start, p.start + p.length - 1)))))").cast("long"))
            .select(F.col("doc_id").alias("hit_id"), F.col("print").alias("hit_print"), "n_hit", "items"))
    hits = small_side(store(hits, "hits"))
    counted = document_key(documents).select("doc_id", "print", F.size(split_words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("print") == F.col("hit_print")), "left")
            .select("doc_id", "print", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
