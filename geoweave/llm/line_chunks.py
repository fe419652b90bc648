"""Removal of passages that repeat across documents, found as runs of whole lines.

A passage is a run of lines with more than MOST_WORDS words in all.  Every such
run is made of its shortest pieces that still have so many words, one from
each of its lines downwards and one from each upwards.  So where two texts
share a passage, wherever it begins and whatever stands around it, they share
its pieces, and it is enough to compare those.  Of equal ones the first in the
corpus stays.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.tables import small_side, store
from geoweave.llm.words import limit_batches

MOST_WORDS = 50
# Some scripts set no spaces between words: each Han or kana sign counts as a word, and so do four signs of Thai, Lao, Burmese or Khmer.
SIGNS, LETTERS = r"぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff", r"฀-໿က-႟ក-៿"
WORD = re.compile(rf"[{SIGNS}]|[{LETTERS}]{{1,4}}|[^\s{SIGNS}{LETTERS}]+")
# Pieces with more places than this are looked up apart, so that no task gets all places of one.
COMMON = 1000


def count_words(line: str) -> int:
    return len(line.split()) if line.isascii() else len(WORD.findall(line))


def pieces(text: str) -> list[tuple[int, int, bytes]]:
    """(first line, last line, digest) of the shortest runs with more than MOST_WORDS words, from each line with words down and up."""
    lines = text.split("\n")
    words = [count_words(line) for line in lines]
    if sum(words) <= MOST_WORDS:
        return []
    # ``held`` words stand from the line at ``first`` to here.
    filled, found, first, held = [i for i, n in enumerate(words) if n], set(), 0, 0
    for line in filled:
        held += words[line]
        while held > MOST_WORDS:
            found.add((filled[first], line))
            held -= words[filled[first]]
            first += 1
        if first:
            found.add((filled[first - 1], line))
    digests = [blake2b(line.encode(), digest_size=16).digest() for line in lines]
    return [(a, b, blake2b(b"".join(digests[a:b + 1]), digest_size=16).digest()) for a, b in sorted(found)]


def pieces_of(text: Column) -> Column:
    """array<struct<start, end, digest>>: the pieces of each text; null for null."""
    limit_batches()

    @F.pandas_udf("array<struct<start: int, end: int, digest: binary>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": a, "end": b, "digest": d} for a, b, d in pieces(t)], na_action="ignore")

    return found(text)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages taken out of text, and one column more: removed, how many passages.

    The first occurrence stays, by doc_id, then place in the text; a passage
    that overlaps its own first occurrence is no repeat.  Rows that are equal
    in doc_id and text are one document and stay alike.  Null and empty texts
    are left as they are; a text that only repeats others becomes empty.
    """
    key = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("print")]
    placed = documents.where("text is not null").select(*key, F.explode(pieces_of(F.col("text"))).alias("piece"))
    placed = store(placed.select("piece.digest", F.struct("id", "print", "piece.start", "piece.end").alias("here")), "passages")
    # Copies meet before they are shuffled.
    repeated = store(placed.groupBy("digest").agg(F.min("here").alias("first"), F.max("here").alias("last"), F.count("*").alias("n"))
                     .where("first <> last").select("digest", "first", "n"), "repeated-passages")
    common, rare = (small_side(repeated.where(F.col("n") > COMMON if often else F.col("n") <= COMMON).drop("n")) for often in (True, False))
    known = placed.join(common, "digest", "left")
    later = known.where("first is not null").unionByName(known.where("first is null").drop("first").join(rare, "digest"))
    later = later.where("not (here.id <=> first.id and here.print = first.print and here.start <= first.end)")
    cuts = small_side(store(later.groupBy("here.id", "here.print").agg(F.collect_set(F.struct("here.start", "here.end")).alias("runs")), "cut-passages"))

    names = documents.columns
    keyed = documents.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), *key)
    joined = keyed.join(cuts.toDF("cut_id", "cut_print", "runs"), F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("print") == F.col("cut_print")), "left")
    rest = joined.select("row", without(F.col("row.text"), F.col("runs")).alias("kept"))
    return rest.select(*(F.col("kept.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in names),
                       F.col("kept.removed").alias("removed" if "removed" not in names else "removed_chunks"))


def cut_out(text: str, runs: list[tuple[int, int]]) -> tuple[str, int]:
    """The text less these runs of lines and the blank lines after them, and how many separate passages they were."""
    lines = text.split("\n")
    gone = bytearray(len(lines))
    for start, end in runs:
        gone[start:end + 1] = b"\1" * (end + 1 - start)
    for i in range(1, len(lines)):
        gone[i] |= gone[i - 1] and not lines[i].strip()
    kept = [line for line, g in zip(lines, gone) if not g]
    return "\n".join(kept) if any(map(str.strip, kept)) else "", len(re.findall(b"\1+", gone))


def without(text: Column, runs: Column) -> Column:
    """struct<text, removed>: the text less these runs of lines; a text that isn't cut isn't read."""
    limit_batches()

    @F.pandas_udf("text string, removed int")
    def rest_of(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rest = [(t, 0) if t is None or g is None else cut_out(t, [(r["start"], r["end"]) for r in g]) for t, g in zip(texts, gone)]
        return pd.DataFrame({"text": pd.Series([t for t, _ in rest], dtype=object), "removed": [n for _, n in rest]})

    return rest_of(text, runs)
