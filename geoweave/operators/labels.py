"""Human labels on (messy, canonical) address pairs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["messy_address", "canonical_address"]
LABELS = ("match", "distinct")


def merge_labels(labels: DataFrame) -> DataFrame:
    """Latest label per pair: highest round, then latest time, then highest id.

    ``labels`` may be the saved labels unioned with new ones; every event
    counts in ``times_labelled``.
    """
    latest = F.max(F.struct("round", "labelled_at", "label_id", "label"))
    return (labels.groupBy(*PAIR)
            .agg(latest.alias("e"), F.count(F.lit(1)).alias("times_labelled"))
            .select(*PAIR, F.col("e.label").alias("label"), F.col("e.round").alias("last_round"),
                    "times_labelled"))


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Pairs labelled both match and distinct, with their latest label."""
    counts = (labels.groupBy(*PAIR)
              .agg(F.count_if(F.col("label") == "match").alias("match_events"),
                   F.count_if(F.col("label") == "distinct").alias("distinct_events"),
                   F.max(F.struct("round", "labelled_at", "label_id", "label")).alias("e")))
    return (counts.where((F.col("match_events") > 0) & (F.col("distinct_events") > 0))
            .select(*PAIR, "match_events", "distinct_events", F.col("e.label").alias("latest_label")))


def round_summary(labels: DataFrame) -> DataFrame:
    """Per labelling round: events, labels, first-seen pairs and labellers."""
    first_round = labels.groupBy(*PAIR).agg(F.min("round").alias("round"))
    new_pairs = first_round.groupBy("round").agg(F.count(F.lit(1)).alias("new_pairs"))
    per_round = (labels.groupBy("round")
                 .agg(F.count(F.lit(1)).alias("label_events"),
                      F.count_if(F.col("label") == "match").alias("match_events"),
                      F.count_if(F.col("label") == "distinct").alias("distinct_events"),
                      F.countDistinct("labeller").alias("labellers")))
    return (per_round.join(new_pairs, "round", "left")
            .select("round", "label_events", "match_events", "distinct_events",
                    F.coalesce("new_pairs", F.lit(0)).cast("long").alias("new_pairs"), "labellers"))


def export_lists(merged: DataFrame) -> DataFrame:
    """Exactly two rows, 'match' and 'distinct', each with its sorted pair list.

    Label lists belong in one training file, so each list is by nature held
    together; a list is built by one grouped collect per label.  The two
    fixed label rows come from a literal frame joined left, so an empty list
    still appears.
    """
    spark = merged.sparkSession
    lists = (merged.groupBy("label")
             .agg(F.sort_array(F.collect_list(F.struct(*PAIR))).alias("pairs")))
    both = spark.createDataFrame([(lbl,) for lbl in LABELS], "label string")
    pair_type = "array<struct<messy_address:string,canonical_address:string>>"
    return (both.join(lists, "label", "left")
            .select("label",
                    F.coalesce("pairs", F.array().cast(pair_type)).alias("pairs"))
            .select("label", F.size("pairs").cast("long").alias("pair_count"), "pairs"))


# A pair in a training file: a tagged tuple of two records.
PAIR_ENTRY = "struct<__class__: string, __value__: array<struct<complete_address: string>>>"


def write_training_file(merged: DataFrame, path: str) -> None:
    """Write one JSON object whose match and distinct lists hold the labelled pairs.

    Each pair is a tuple of the messy and the canonical record, in the same
    sorted order as ``export_lists``.
    """
    def record(address):
        return F.struct(address.alias("complete_address"))

    def entry(pair):
        return F.struct(F.lit("tuple").alias("__class__"),
                        F.array(record(pair["messy_address"]), record(pair["canonical_address"])).alias("__value__"))

    lists = export_lists(merged).select("label", F.transform("pairs", entry).alias("p"))
    obj = lists.groupBy().agg(*[F.first(F.when(F.col("label") == label, F.col("p")), ignorenulls=True).alias(label) for label in LABELS])
    (obj.select(F.to_json(F.struct(*LABELS)).alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))


_LATEST = "arg_max(label, (round, labelled_at, label_id))"

MERGED_LABELS_SQL = f"""
SELECT messy_address, canonical_address, {_LATEST} AS label,
       CAST(max(round) AS INTEGER) AS last_round, count(*) AS times_labelled
FROM labelled_pairs GROUP BY messy_address, canonical_address
"""

LABEL_CONFLICTS_SQL = f"""
SELECT messy_address, canonical_address,
       count(*) FILTER (WHERE label = 'match') AS match_events,
       count(*) FILTER (WHERE label = 'distinct') AS distinct_events,
       {_LATEST} AS latest_label
FROM labelled_pairs GROUP BY messy_address, canonical_address
HAVING count(*) FILTER (WHERE label = 'match') > 0 AND count(*) FILTER (WHERE label = 'distinct') > 0
"""

ROUND_SUMMARY_SQL = """
WITH f AS (SELECT min(round) AS round FROM labelled_pairs GROUP BY messy_address, canonical_address)
SELECT CAST(l.round AS INTEGER) AS round, count(*) AS label_events,
       count(*) FILTER (WHERE label = 'match') AS match_events,
       count(*) FILTER (WHERE label = 'distinct') AS distinct_events,
       coalesce((SELECT count(*) FROM f WHERE f.round = l.round), 0) AS new_pairs,
       count(DISTINCT labeller) AS labellers
FROM labelled_pairs l GROUP BY l.round
"""


def read_training_file(spark, path: str):
    """Labelled pairs from a training file: (messy_address, canonical_address, label).

    A missing file reads as no labels; any other fault is raised.
    """
    schema = ", ".join(f"`{label}` array<{PAIR_ENTRY}>" for label in LABELS)
    try:
        obj = spark.read.schema(schema).option("multiLine", "true").json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "messy_address string, canonical_address string, label string")
    match, distinct = (obj.select(F.explode(F.col(f"{label}.__value__")).alias("pair"), F.lit(label).alias("label"))
                       for label in LABELS)
    return match.unionByName(distinct).select(F.col("pair")[0]["complete_address"].alias("messy_address"),
                                              F.col("pair")[1]["complete_address"].alias("canonical_address"), "label")


def update_training_file(saved: str, new_labels: DataFrame, path: str) -> None:
    """Write the training file ``saved`` with new labels merged in to ``path``, another file.

    A newly labelled pair takes its latest new label, any other keeps its
    saved one.  A missing saved file counts as empty.
    """
    new = merge_labels(new_labels).select(*PAIR, "label")
    kept = read_training_file(new_labels.sparkSession, saved).join(new, PAIR, "left_anti")
    write_training_file(kept.unionByName(new), path)
