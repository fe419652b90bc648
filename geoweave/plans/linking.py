"""A link run over a versioned messy table.

One run reads the latest committed version of the table, links its unlinked
rows, writes the matches file, then commits the linked table as a new
version and reports the counts.  Rows already linked are never changed, so
a run that stops before its commit can simply be run again: it starts from
the same committed version and links the same rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators.model import MatchModel
from geoweave.operators.versions import read_latest, write_version
from geoweave.plans.licenses import load_exports
from geoweave.plans.matching import link_records, update_block_index

MATCH_FILE_SCHEMA = "messy_id long, canonical_id long, confidence double"


def write_matches_file(matches: DataFrame, path: str) -> DataFrame:
    """Headerless CSV of (messy_id, canonical_id, confidence), read back typed.

    The file has no header line, and it is read back with an explicit schema
    and no header, so no row is taken for a header and lost.
    """
    (matches.select("messy_id", "canonical_id", "confidence")
     .write.mode("overwrite").option("header", "false").csv(path))
    return matches.sparkSession.read.schema(MATCH_FILE_SCHEMA).option("header", "false").csv(path)


def link_table(spark: SparkSession, root: str, gazetteer: DataFrame, model: MatchModel,
               key: str = "record_id", index_root: str | None = None) -> dict[str, int]:
    """Link the latest committed version under ``root`` and commit the result.

    With ``index_root``, the gazetteer's block index there is brought up to date and read.

    Returns the version written, rows just linked and rows still unlinked.
    """
    current = read_latest(spark, root)
    before = current.where(F.col("address_id").isNotNull()).count()
    start = _version_of(spark, root)
    prepared = None if index_root is None else update_block_index(gazetteer, model, index_root)
    linked, matches = link_records(current, gazetteer, model, key=key, prepared=prepared, matches_path=f"{root}/_text_matches/from-version-{start}")
    run = f"{root}/_matches/from-version-{start}"
    write_matches_file(matches, run)
    version = write_version(linked, root, note=f"linked with model {model.fingerprint}")
    after = read_latest(spark, root)
    counts = after.agg(F.count_if(F.col("address_id").isNotNull()).alias("linked"),
                       F.count_if(F.col("address_id").isNull()).alias("unlinked")).first()
    return {"version": version, "just_linked": int(counts["linked"]) - before,
            "still_unlinked": int(counts["unlinked"])}


def link_exports(exports: DataFrame, gazetteer: DataFrame, model: MatchModel, target: str) -> DataFrame:
    """Load license exports with their links, in one run; returns the common columns of their tables.

    Leaves one typed, linked table per export, the matches file under
    ``target``/_matches (record "export-record_no", gazetteer id, confidence) and
    the numbers of linked and unlinked rows of each export under
    ``target``/_link_counts.  Running it again replaces all of them alike.
    """
    def link(table: DataFrame) -> DataFrame:
        keyed = table.withColumn("record", F.concat_ws("-", "export_id", "record_no"))
        linked, matches = link_records(keyed, gazetteer, model, key="record", matches_path=f"{target}/_text_matches")
        (matches.where("rank = 1").select(F.col("messy_id").alias("record"), "canonical_id", "confidence")
         .write.mode("overwrite").option("header", "false").csv(f"{target}/_matches"))
        return linked.drop("record")

    loaded = load_exports(exports, target, link=link)
    (loaded.groupBy("export_id").agg(F.count_if(F.col("address_id").isNotNull()).alias("linked"), F.count_if(F.col("address_id").isNull()).alias("unlinked"))
     .write.mode("overwrite").parquet(f"{target}/_link_counts"))
    return loaded


def _version_of(spark: SparkSession, root: str) -> int:
    from geoweave.operators.versions import latest_version
    return latest_version(spark, root) or 0
