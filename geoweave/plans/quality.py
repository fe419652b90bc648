"""How well records link: against known true addresses, and by what each address part tells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.agreement import learn_weights

# Address parts of a license record and of an address point.
COMPARED_FIELDS = {"direction": ("street_dir", "stnameprd"), "name": ("street_name", "stname"), "type": ("street_type", "stnamepot"), "unit": ("unit", "subaddcom")}

def link_quality(checked: DataFrame, winners: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per source, and one with source_name null for all: counts, precision and recall.

    ``checked`` holds check_id, source_name and true_address_id (null where the
    place has no address point).  ``winners`` holds check_id and gazetteer_id
    of each link.  A link is right if its gazetteer row carries the true
    address id or shares its whole address with a row that does: the text
    alone can't tell these apart.
    """
    texts = gazetteer.select("id", "address_id", "complete_address")
    linked = winners.join(texts.withColumnRenamed("id", "gazetteer_id"), "gazetteer_id").select("check_id", "address_id", "complete_address")
    truth = checked.where("true_address_id is not null").select("check_id", "true_address_id")
    true_texts = (truth.join(texts.select(F.col("address_id").alias("true_address_id"), "complete_address"), "true_address_id")
                  .select("check_id", "complete_address", F.lit(True).alias("same_text")).distinct())
    judged = (checked.select("check_id", "source_name", "true_address_id").join(linked, "check_id", "left").join(true_texts, ["check_id", "complete_address"], "left")
              .select("source_name", F.col("true_address_id").isNotNull().alias("known"), F.col("address_id").isNotNull().alias("linked"),
                      F.coalesce((F.col("address_id") == F.col("true_address_id")) | F.col("same_text"), F.lit(False)).alias("correct")))
    by_source = judged.groupBy("source_name").agg(F.count("*").alias("checked_count"), *(F.count_if(c).alias(f"{c}_count") for c in ("known", "linked", "correct")))
    counts = [f"{c}_count" for c in ("checked", "known", "linked", "correct")]
    every = by_source.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)).select(F.lit(None).cast("string").alias("source_name"), *counts)
    return by_source.union(every).select("source_name", *counts, F.try_divide("correct_count", "linked_count").alias("precision"), F.try_divide("correct_count", "known_count").alias("recall"))


def field_weights(licenses: DataFrame, points: DataFrame) -> DataFrame:
    """(field, m, u, match_share): how often each address part agrees in pairs of one place and of two, learned without labels.

    Pairs have the house number and the ZIP code in common.  Rows that are
    alike in all that is compared are counted before they meet, so a crowded
    number makes few rows; repeated records still count each time.
    """
    clean = lambda c: F.nullif(F.upper(F.btrim(c, F.lit(" "))), F.lit(""))
    left = (licenses.select(F.col("street_number").alias("number"), F.left("zip_code", F.lit(5)).alias("zip"), *(clean(a).alias(f) for f, (a, _) in COMPARED_FIELDS.items()))
            .groupBy("number", "zip", *COMPARED_FIELDS).agg(F.count("*").alias("n")))
    right = (points.select(F.col("addrno").cast("string").alias("number"), F.col("zip5").alias("zip"), *(clean(b).alias(f"point_{f}") for f, (_, b) in COMPARED_FIELDS.items()))
             .groupBy("number", "zip", *(f"point_{f}" for f in COMPARED_FIELDS)).agg(F.count("*").alias("point_n")))
    agree = {f: F.when(F.col(f) == F.col(f"point_{f}"), "agree").when(F.col(f) != F.col(f"point_{f}"), "differ").alias(f) for f in COMPARED_FIELDS}
    patterns = (left.join(right, ["number", "zip"]).select(*agree.values(), (F.col("n") * F.col("point_n")).alias("pairs"))
                .groupBy(*COMPARED_FIELDS).agg(F.sum("pairs").alias("pairs")).toPandas())
    start = lambda share: {f: {"agree": share, "differ": 1 - share} for f in COMPARED_FIELDS}
    learned = learn_weights(patterns, start(0.9), start(0.1), dict.fromkeys(COMPARED_FIELDS, ("agree", "differ")))
    return licenses.sparkSession.createDataFrame([(f, learned.m[f]["agree"], learned.u[f]["agree"], learned.match_share) for f in COMPARED_FIELDS],
                                                 "field string, m double, u double, match_share double")
