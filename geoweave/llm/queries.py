"""Each operator over its whole table, as functions of the session and the folder of tables.

Where an operator returns texts, spans or lists, the query keeps digests of
them, by which two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import bpe, contamination, host_trust, language, line_chunks, near_duplicates, nearest, secret_scan, source_divergence, top_k, toxicity, warc
from geoweave.llm.samples import held_out
from geoweave.session import scratch_path
from geoweave.sources.tables import read_table

# Hosts and paths whose verdict is known.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url: by rule, else by the trust that reaches its host."""
    return host_trust.judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    documents = read_table(spark, tables, "documents")
    field = toxicity.train(documents, read_table(spark, tables, "labels"))
    judged = documents.select("doc_id", held_out().alias("held_out"), toxicity.judge(F.col("text"), field).alias("t"))
    return judged.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"), F.col("t.spans").alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, as they stand and inside encoded layers."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("s"))
    of = lambda kind: F.size(F.filter("s.plain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of, secret_scan.KINDS), sha256(secret_scan.span_list(F.col("s.plain"))).alias("base_sha256"),
                        secret_scan.span_list(F.col("s.found")).alias("spans"), F.col("s.unread").alias("unread_layers"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the highest inner product with every fiftieth one, in whole 256ths."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = top_k.search(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, tables, "pages"), path)
    return warc.read_records(spark, path)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    groups = near_duplicates.group_near_duplicates(read_table(spark, tables, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    coded = read_table(spark, tables, "documents").select("doc_id", bpe.encode_and_decode(F.col("text")).alias("t"))
    return coded.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"), sha256(F.array_join(F.col("t.ids").cast("array<string>"), " ")).alias("ids_sha256"),
                        sha256(F.col("t.decoded")).alias("decoded_sha256"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that earlier documents hold already."""
    return line_chunks.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    found = contamination.contaminated_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), sha256(F.array_join("items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    documents = read_table(spark, tables, "documents")
    tagger = language.train(documents)
    named = documents.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), tagger).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.language").alias("lang_pred"), F.col("l.score").alias("score"))


def source_divergence_audit(spark: SparkSession, tables: str) -> DataFrame:
    """What sets the wording of each source apart from others of its language."""
    return source_divergence.audit_sources(read_table(spark, tables, "documents"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest(vectors.where("id % 20 = 0"), vectors, 20).withColumnRenamed("id", "vec_id")
