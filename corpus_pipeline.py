"""From raw documents to token ids: the stages that clean a training corpus, in order.

Every stage takes the documents that the one before it kept, and all but the
last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import bpe, contamination, language, line_chunks, near_duplicates
from geoweave.llm.tables import small_side, store
from geoweave.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are written in a language; null texts and texts without a letter go."""
    tagger = language.train(docs)
    if tagger is None:
        # No label to learn a language from: any text with a letter is in one.
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    named = docs.withColumn("_language", language.identify(F.col("text"), tagger))
    return named.where(F.col("_language.language") != language.UNDETERMINED).drop("_language")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that earlier documents hold; a document with nothing else goes."""
    left = line_chunks.remove_repeats(docs)
    whole = (F.col(left.columns[-1]) == 0) | (F.btrim(F.col("text"), F.lit(" \r\n\t")) != "")
    kept = left.where(whole).select(*(f"`{c}`" for c in docs.columns))
    return kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType)) if "n_chars" in kept.columns else kept


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and one row of equal ones.

    Documents are told apart by doc_id and a fingerprint of the text; those
    without an id come last.
    """
    keyed = docs.withColumn("_key", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("print")))
    groups = near_duplicates.group_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    told = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.max(F.expr("doc_id <> component_id")).alias("_gone"), F.count("*").alias("_rows"))
    told = small_side(store(told.where("_gone or _rows > 1"), "near-duplicates"))
    marked = keyed.join(told, "_key", "left")
    # Only rows that have an equal are shuffled with their texts.
    kept = marked.where("_gone is null").unionByName(marked.where("not _gone").dropDuplicates(["_key"]))
    return kept.select(*(f"`{c}`" for c in docs.columns))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    passages = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    hit = small_side(store(passages.select(F.col("doc_id").alias("hit_id"), F.col("print").alias("hit_print")).distinct(), "contaminated"))
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_print")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return docs.select("doc_id", bpe.encode_and_decode(F.col("text")).alias("t")).select("doc_id", "t.ids", "t.decoded")


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark contamination", remove_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is a table of its own."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
