"""Writing match winners back into a messy table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import normalize_address


def pick_winners(matches: DataFrame, record_key: str = "record_id") -> DataFrame:
    """One winning match per record: highest confidence, then lowest gazetteer id.

    ``matches`` holds (record_key, gazetteer_id, address_id, confidence).  A
    grouped max over a struct keeps map-side combining, so a record with many
    candidates never needs its whole group in one place.
    """
    best = F.max(F.struct(F.col("confidence"), (-F.col("gazetteer_id")).alias("neg_id"),
                          F.col("address_id")))
    return (matches.groupBy(record_key).agg(best.alias("w"))
            .select(record_key,
                    (-F.col("w.neg_id")).alias("gazetteer_id"),
                    F.col("w.address_id").alias("winner_address_id"),
                    F.col("w.confidence").alias("winner_confidence")))


def apply_links(records: DataFrame, winners: DataFrame, record_key: str = "record_id") -> DataFrame:
    """Set address_id and match_confidence from ``winners`` on unlinked rows.

    Rows already linked keep both columns exactly as stored, whatever their
    confidence; so do rows without a winner.  The row count never changes.
    """
    joined = records.join(winners, record_key, "left")
    take = F.col("address_id").isNull() & F.col("winner_address_id").isNotNull()
    return (joined
            .withColumn("gazetteer_id", F.when(take, F.col("gazetteer_id")))
            .withColumn("match_confidence",
                        F.when(take, F.col("winner_confidence")).otherwise(F.col("match_confidence")))
            .withColumn("address_id",
                        F.when(take, F.col("winner_address_id")).otherwise(F.col("address_id")))
            .drop("winner_address_id", "winner_confidence"))


def exact_text_matches(messy: DataFrame, gazetteer: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Stand-in matcher: an unlinked record pairs with points whose complete
    address equals its normalised address, exactly, at a fixed confidence.

    The gazetteer side is reduced to one row per address text (lowest id with
    an address id) before the join, so the join emits one pair per record.
    """
    best_point = (gazetteer.where(F.col("address_id").isNotNull())
                  .groupBy("complete_address")
                  .agg(F.min(F.struct("id", "address_id")).alias("p"))
                  .select(F.col("complete_address").alias("_a"),
                          F.col("p.id").alias("gazetteer_id"), F.col("p.address_id").alias("address_id")))
    pending = (messy.where(F.col("address_id").isNull())
               .select("record_id", normalize_address("complete_address").alias("_a"))
               .where(F.col("_a") != ""))
    return (pending.join(best_point, "_a")
            .select("record_id", "gazetteer_id", "address_id", F.lit(confidence).alias("confidence")))


def write_back_exact_text_links(messy: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The messy table with exact-text winners written into unlinked rows."""
    winners = pick_winners(exact_text_matches(messy, gazetteer))
    return (apply_links(messy.select("record_id", "address_id", "match_confidence"), winners)
            .select("record_id", "address_id", "match_confidence", "gazetteer_id"))


def write_back_to_new_version(spark, root: str, gazetteer: DataFrame) -> int:
    """Apply exact-text winners to the latest committed version under ``root``
    and commit the result as the next version; the version read is never
    overwritten.  Returns the new version number."""
    from geoweave.operators.versions import read_latest, write_version
    current = read_latest(spark, root)
    winners = pick_winners(exact_text_matches(current, gazetteer))
    updated = apply_links(current, winners).drop("gazetteer_id")
    return write_version(updated, root, note="exact-text write-back")
