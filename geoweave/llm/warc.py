"""WARC archives written and read back as rows of bounded size.

A page becomes a WARC record.  A long payload is a chain of segments, as the
format provides: rows of record id and segment number, none larger than one
chunk, so no task ever holds a long record.  Reading checks each record's
digest, for chains by taking in one segment after another.

Files hold a record per Spark row, so writing them is atomic and reading them
splits anywhere.  Records are told apart by the empty line and version that
start the next one; a payload that holds those very characters is cut in the
middle of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.tables import small_side, store

VERSION = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
# Characters of a payload in one segment.
CHUNK = 1 << 16
# Shorter payloads are always stored, even if equal ones are.
LEAST_REVISIT = 1000

# A payload in chunks; one that holds a version line is cut within it first.
CHUNKS = f"""
if(body = '', array(''), flatten(transform(
  if(contains(body, 'WARC/1.1\\r\\n'), split(body, '(?<=WA)(?=RC/1[.]1\\r\\n)'), array(body)),
  part -> regexp_extract_all(part, '(?s).{{1,{CHUNK}}}', 0))))
"""


def with_payload(pages: DataFrame) -> DataFrame:
    """page_id, url, body, its bytes and SHA-1 digest of each page; a null html is an empty body."""
    body = F.coalesce(F.col("html"), F.lit(""))
    return pages.select("page_id", "url", body.alias("body"), F.octet_length(body).cast("long").alias("bytes"),
                        F.sha1(body.cast("binary")).alias("digest"))


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of every page whose payload an equal page with a larger id stores, each once.

    Copies are counted before they are shuffled, and no payload is.
    """
    long = with_payload(pages).where(F.col("bytes") >= LEAST_REVISIT).select("page_id", "digest")
    copied = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return long.join(copied, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def header(name: str, value: Column) -> Column:
    """One header line; none for null.  Line ends within a value are escaped."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per row of ``pages`` (page_id, url, html) into WARC files under ``path``.

    ``date`` is the crawl time that the records state.  Rows with the same
    page_id are records of their own, told apart by the number of their chain.
    """
    stored = (with_payload(pages).join(small_side(store(revisits(pages), "revisits")), ["page_id", "digest"], "left")
              .withColumn("record", F.monotonically_increasing_id()))
    revisit = F.col("refers_to").isNotNull()
    segments = (stored.withColumn("chunks", F.when(revisit, F.array(F.lit(""))).otherwise(F.expr(CHUNKS)))
                .withColumn("n", F.size("chunks")).select("*", F.posexplode("chunks").alias("i", "chunk")).drop("body", "chunks"))
    first, chain = F.col("i") == 0, F.col("n") > 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                  F.col("bytes").cast("string"), F.lit(GAP))).otherwise("")
    block = F.concat(http, F.col("chunk"))
    record = F.concat(
        F.lit(VERSION),
        header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        header("WARC-Record-ID", F.when(first, page_uri(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), F.col("i").cast("string"), F.lit(">")))),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", page_uri(F.col("refers_to"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Segment-Number", F.when(chain, F.col("i") + 1)),
        header("WARC-Segment-Origin-ID", F.when(~first, page_uri(F.col("page_id")))),
        header("Chain-Number", F.when(chain, F.col("record"))),
        header("Content-Type", F.when(first, "application/http;msgtype=response")),
        header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block)
    segments.select(record.alias("value")).write.text(path, lineSep=GAP)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives: page_id, number, chained, chain, type, refers_to, bytes, digest, chunk.

    ``number`` counts the chunks of a record from 1; type, refers_to and bytes
    stand on the first.
    """
    records = spark.read.text(path, lineSep=GAP + VERSION)
    head = F.concat(F.substring_index("value", GAP, 1), F.lit("\r\n"))
    field = lambda name, of="head": F.nullif(F.regexp_extract(of, f"(?:^|\n){name}: ([^\r]*)\r", 1), F.lit(""))
    uri = lambda value: F.regexp_extract(value, "<urn:page:(-?[0-9]+)", 1).try_cast("long")
    # The length stated ends the block; the last record of a file has an empty line more.
    block = F.expr("substring(cast(substring(value, length(head) + 3) as binary), 1, cast(length as int))")
    records = records.withColumn("head", head).withColumn("length", field("Content-Length"))
    parts = records.select(
        uri(field("WARC-Record-ID")).alias("page_id"), F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("number"),
        field("WARC-Segment-Number").isNotNull().alias("chained"), field("Chain-Number").try_cast("long").alias("chain"), field("WARC-Type").alias("type"), uri(field("WARC-Refers-To")).alias("refers_to"),
        F.substring(field("WARC-Payload-Digest"), 6, 40).alias("digest"), block.alias("block"))
    http = F.when(F.col("number") == 1, F.substring_index(F.substring(F.col("block"), F.lit(1), F.lit(200)).cast("string"), GAP, 1))
    return (parts.withColumn("http", http)
            .withColumn("bytes", F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).try_cast("long"))
            .withColumn("chunk", F.when(F.col("number") == 1, F.expr("substring(block, octet_length(http) + 5)")).otherwise(F.col("block")))
            .drop("http", "block"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, intact of every record.

    Bytes and digest of a response are those of the payload read, of a revisit
    those of the payload it refers to; ``intact`` says that they are as stated.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.where(~F.col("chained"))
    revisit = F.col("type") == "revisit"
    single = whole.select(
        "page_id", F.when(revisit, F.col("bytes")).otherwise(F.octet_length("chunk")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha1("chunk")).alias("payload_digest"), F.col("type").alias("record_type"), "refers_to",
        (revisit | (F.sha1("chunk") == F.col("digest"))).alias("intact"))
    chains = chunks.where("chained").select("page_id", "chain", "number", "digest", "chunk").repartition("page_id", "chain").sortWithinPartitions("page_id", "chain", "number")
    return single.unionByName(chains.drop("chain").mapInPandas(digest_chains, single.schema))


def digest_chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per record from its chunks in order; only the running digest is held."""
    page, stated, digest, size = None, None, None, 0
    row = lambda: pd.DataFrame([(page, size, digest.hexdigest(), "response", None, digest.hexdigest() == stated)],
                               columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"])
    for batch in batches:
        for page_id, number, of_record, chunk in batch.itertuples(index=False):
            if number == 1:
                if digest:
                    yield row()
                page, stated, digest, size = page_id, of_record, hashlib.sha1(), 0
            digest.update(chunk)
            size += len(chunk)
    if digest:
        yield row()
