"""Learning the match model from labelled pairs.

* ``fit_scorer``: logistic regression with L2 regularisation over pair
  features (Spark ML; gradients are aggregated on executors).
* ``learn_blocking_rules``: greedy weighted set cover.  The elements are the
  labelled matches; a rule covers a match when both addresses get the same
  key from it.  A rule's cost is the number of candidate pairs it makes per
  messy address, counted from the key frequencies of both tables without
  building any pair.  Rules whose pairs exceed ``ppc`` of all messy x
  gazetteer pairs are never chosen.  Each round is one aggregate over the
  labelled matches and picks the rule with the lowest cost per newly
  covered match, ties broken by rule name, until no rule covers another.
  Where that rule makes more than ``MANY_PAIRS`` pairs per address, a narrow
  rule that covers some of the matches goes first.
* ``sample_pairs`` / ``pairs_to_label``: pairs for people to label next.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.address import with_address_components
from geoweave.functions.text import normalize_address
from geoweave.operators.blocking import NARROW_RULES, RULE_POOL, rule_key
from geoweave.operators.labels import merge_labels
from geoweave.operators.model import STARTER_MODEL, MatchModel
from geoweave.operators.pair_sample import sample_candidate_pairs
from geoweave.operators.scoring import FEATURES, feature_struct
from geoweave.operators.versions import latest_version, read_latest, write_version
from geoweave.session import spread
from geoweave.plans.matching import (prepare_gazetteer, prepare_queries, query_candidates,
                                     score_pairs)

PPC = 0.1                      # a rule may pair at most this share of all pairs
MANY_PAIRS = 2.0               # pairs per messy address from which on narrow rules are preferred
_ROWS = "__rows__"             # stands for a rule that all rows of a side share


def parsed_labels(labels: DataFrame) -> DataFrame:
    """Merged labels (latest per pair) with both sides parsed and a 0/1 target."""
    merged = merge_labels(labels).select(
        "messy_address", "canonical_address", "label",
        normalize_address("messy_address").alias("_m"), normalize_address("canonical_address").alias("_c"),
        F.when(F.col("label") == "match", F.lit(1.0)).otherwise(F.lit(0.0)).alias("target"))
    parsed = with_address_components(with_address_components(merged, "_m", "q_comp"), "_c", "g_comp")
    return parsed.drop("_m", "_c")


def labelled_features(labels: DataFrame) -> DataFrame:
    parsed = parsed_labels(labels)
    feats = feature_struct(F.col("q_comp"), F.col("g_comp"))
    return parsed.select("messy_address", "canonical_address", "target",
                         *[feats[f].alias(f) for f in FEATURES])


def fit_scorer(labels: DataFrame, reg_param: float = 0.01) -> tuple[dict[str, float], float]:
    """Weights and intercept of an L2-regularised logistic regression on labels."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(labelled_features(labels))
    lr = LogisticRegression(featuresCol="x", labelCol="target", regParam=reg_param,
                            elasticNetParam=0.0, maxIter=50, tol=1e-6, standardization=True)
    fitted = lr.fit(data)
    weights = {f: float(w) for f, w in zip(FEATURES, fitted.coefficients.toArray())}
    return weights, float(fitted.intercept)


def rule_pair_costs(messy: DataFrame, gazetteer: DataFrame, rules=tuple(RULE_POOL)) -> DataFrame:
    """Per rule: candidate pairs it would make, pairs per messy address, share of all pairs.

    Keys of every pool rule are counted on each side with map-side partial
    aggregation; the product of the two counts per key, summed per rule, is
    the pair count.  No pair is materialised.
    """
    texts = with_address_components(
        spread(messy.select("complete_address")).select(normalize_address("complete_address").alias("query"))
        .where(F.col("query") != "").distinct(),
        "query", "c")
    points = with_address_components(
        spread(gazetteer.select(normalize_address("complete_address").alias("_text"))), "_text", "c")

    def keys_of(df, messy_side):
        # Whole numbers are counted much faster than texts; a key is hashed with the name of its rule.
        keyed = [rule_key(r, F.col("c")) for r in rules]
        hashes = F.array(F.lit(0).cast("long"), *[F.when(k.isNotNull(), F.xxhash64(k)) for k in keyed])
        # The keys are a column of their own first, so that what they share is worked out once.
        rows = df.select(hashes.alias("keys")).select(F.posexplode_outer("keys").alias("rule", "key")).where(F.col("key").isNotNull())
        return rows.select("rule", "key", F.lit(int(messy_side)).cast("long").alias("nq"), F.lit(int(not messy_side)).cast("long").alias("ng"))

    # Each row also has the key 0 of rule 0, whose counts are the rows of both sides.
    joined = (keys_of(texts, True).unionByName(keys_of(points, False))
              .groupBy("rule", "key").agg(F.sum("nq").alias("nq"), F.sum("ng").alias("ng"))
              .groupBy("rule").agg(F.sum(F.col("nq") * F.col("ng")).alias("pair_count"), F.max("nq").alias("rows_q"), F.max("ng").alias("rows_g"))
              .collect())
    by_rule = {[_ROWS, *rules][r["rule"]]: r for r in joined}
    rows = by_rule.get(_ROWS)
    n_q = max(int(rows["rows_q"] or 0), 1) if rows else 1
    n_g = max(int(rows["rows_g"] or 0), 1) if rows else 1
    stats = []
    for r in rules:
        pairs = int(by_rule[r]["pair_count"] or 0) if r in by_rule else 0
        stats.append((r, pairs, pairs / n_q, pairs / (float(n_q) * float(n_g))))
    return messy.sparkSession.createDataFrame(
        stats, "rule string, pair_count long, pairs_per_record double, pair_share double")


def rule_coverage(labels: DataFrame, rules=tuple(RULE_POOL)) -> DataFrame:
    """Labelled pairs with one 0/1 column per rule: 1 when both sides share its key."""
    parsed = parsed_labels(labels)
    cov = [F.coalesce((rule_key(r, F.col("q_comp")) == rule_key(r, F.col("g_comp"))), F.lit(False))
           .cast("int").alias(r) for r in rules]
    return parsed.select("target", *cov)


def learn_blocking_rules(labels: DataFrame, messy: DataFrame, gazetteer: DataFrame,
                         ppc: float = PPC, tried: Sequence[str] = ()) -> tuple[list[str], DataFrame]:
    """Choose blocking rules; returns (chosen rules in order, per-rule statistics).

    Rules in ``tried`` are in use already: neither they nor the matches that they
    cover count any more, and none may be left to choose.  Without them, if no
    affordable rule covers a labelled match, those of the starter rules are
    chosen that are affordable; ValueError if none is.
    Only per-rule numbers (one row per pool rule) come back to the driver.
    """
    rules = list(RULE_POOL)
    spark = labels.sparkSession
    costs = {r["rule"]: r for r in rule_pair_costs(messy, gazetteer, rules).collect()}
    cov = rule_coverage(labels, rules).cache()
    totals = cov.agg(*[F.sum(F.col(r) * F.col("target")).alias(f"m_{r}") for r in rules],
                     *[F.sum(F.col(r) * (1 - F.col("target"))).alias(f"d_{r}") for r in rules],
                     F.sum("target").alias("matches"), F.count(F.lit(1)).alias("pairs")).first()
    n_match = int(totals["matches"] or 0)
    n_distinct = int(totals["pairs"] or 0) - n_match
    eligible = [r for r in rules if costs[r]["pair_share"] <= ppc]
    chosen: list[str] = []
    gains: dict[str, int] = {}
    matches = cov.where(F.col("target") == 1)
    while n_match > 0:
        covered = F.lit(False)
        for r in [*tried, *chosen]:
            covered = covered | (F.col(r) == 1)
        remaining = [r for r in eligible if r not in chosen and r not in tried]
        if not remaining:
            break
        row = matches.where(~covered).agg(
            *[F.sum(F.col(r)).alias(r) for r in remaining]).first()
        options = [((float(costs[r]["pairs_per_record"]) + 1e-9) / row[r], r)
                   for r in remaining if row[r]]
        narrow = [o for o in options if o[1] in NARROW_RULES]
        options = [o for o in options if o not in narrow]
        if not options:
            break
        best = min(options)[1]
        if narrow and costs[best]["pairs_per_record"] > MANY_PAIRS:
            best = min(narrow)[1]
        chosen.append(best)
        gains[best] = int(row[best])
    cov.unpersist()
    if not chosen and not tried:
        chosen = [r for r in STARTER_MODEL.rules if r in eligible]
    if not chosen and not tried:
        raise ValueError(f"every blocking rule would pair more than {ppc} of all records")
    stats = spark.createDataFrame(
        [(r, chosen.index(r) + 1 if r in chosen else None, gains.get(r),
          int(totals[f"m_{r}"] or 0), n_match, int(totals[f"d_{r}"] or 0), n_distinct,
          int(costs[r]["pair_count"]), float(costs[r]["pairs_per_record"]), float(costs[r]["pair_share"]),
          r in eligible) for r in rules],
        "rule string, chosen_order int, new_matches_covered long, matches_covered long, matches long, "
        "distinct_covered long, distinct_pairs long, pair_count long, pairs_per_record double, "
        "pair_share double, eligible boolean")
    return chosen, stats


def train_model(labels: DataFrame, messy: DataFrame, gazetteer: DataFrame,
                reg_param: float = 0.01) -> tuple[MatchModel, DataFrame]:
    """Fit the scorer and learn the blocking rules; returns (model, rule statistics)."""
    weights, intercept = fit_scorer(labels, reg_param)
    rules, stats = learn_blocking_rules(labels, messy, gazetteer)
    return MatchModel(tuple(rules), weights, intercept), stats


_MODEL_CACHE: dict[tuple, MatchModel] = {}


def model_for_tables(spark: SparkSession, tables_dir: str, labels: DataFrame, messy: DataFrame,
                     gazetteer: DataFrame) -> MatchModel:
    """The model learned from one folder's tables, trained once per process.

    The cache key includes the label table's modification time, so new
    labels retrain.
    """
    path = os.path.join(tables_dir, "labelled_pairs.parquet")
    stamp = os.path.getmtime(path) if os.path.exists(path) else None
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir), stamp)
    if key not in _MODEL_CACHE:
        _MODEL_CACHE[key] = train_model(labels, messy, gazetteer)[0]
    return _MODEL_CACHE[key]


def sample_pairs(messy: DataFrame, gazetteer: DataFrame, model: MatchModel,
                 n: int = 30000, seed: int = 0) -> DataFrame:
    """A uniform sample of ``n`` blocked (messy text, gazetteer row) pairs, repeatable for a seed."""
    texts = (spread(messy.where(F.col("address_id").isNull()).select("complete_address"))
             .select(normalize_address("complete_address").alias("query")))
    drawn = sample_candidate_pairs(prepare_queries(texts, model).select(F.col("query").alias("id"), "keys"),
                                   prepare_gazetteer(gazetteer, model).select(F.col("gazetteer_id").alias("id"), "keys"), n, seed)
    addresses = gazetteer.select(F.col("id").alias("gazetteer_id"), F.col("complete_address").alias("canonical_address"))
    return (drawn.select(F.col("left").alias("messy_address"), F.col("right").alias("gazetteer_id")).join(addresses, "gazetteer_id")
            .select("messy_address", "gazetteer_id", "canonical_address"))


def pairs_to_label(messy: DataFrame, gazetteer: DataFrame, labels: DataFrame, model: MatchModel,
                   k: int = 100) -> DataFrame:
    """The ``k`` unlabelled blocked pairs the scorer is least sure about.

    Uncertainty sampling: pairs whose confidence is closest to 0.5, ignoring
    pairs already labelled (compared on normalised text of both sides).
    """
    texts = (spread(messy.where(F.col("address_id").isNull()).select("complete_address"))
             .select(normalize_address("complete_address").alias("query")))
    points = gazetteer.select(F.col("id").alias("gazetteer_id"), normalize_address("complete_address").alias("canonical_address"))
    known = (labels.select(normalize_address("messy_address").alias("query"), normalize_address("canonical_address").alias("canonical_address")).distinct()
             .join(points, "canonical_address").select("query", "gazetteer_id"))
    # Each address brings the points that it is labelled with, so the pairs are neither shuffled nor joined.
    queries = prepare_queries(texts, model).join(known.groupBy("query").agg(F.collect_set("gazetteer_id").alias("known")), "query", "left")
    scored = score_pairs(query_candidates(queries, prepare_gazetteer(gazetteer, model)), model)
    # Only the pairs chosen are joined to their addresses.
    chosen = (scored.where("not coalesce(array_contains(known, gazetteer_id), false)").select("query", "gazetteer_id", "confidence")
              .orderBy(F.abs(F.col("confidence") - F.lit(0.5)), "query", "gazetteer_id").limit(k))
    return (chosen.join(points, "gazetteer_id")
            .select(F.col("query").alias("messy_address"), "gazetteer_id", "canonical_address", "confidence"))


def evaluate(labels: DataFrame, model: MatchModel, threshold: float = 0.8) -> dict[str, float]:
    """Precision and recall of the scorer at ``threshold`` on labelled pairs."""
    from geoweave.operators.scoring import logistic_score
    parsed = parsed_labels(labels)
    conf = logistic_score(model.weights, model.intercept, feature_struct(F.col("q_comp"), F.col("g_comp")))
    row = (parsed.select("target", (conf > threshold).cast("int").alias("p"))
           .agg(F.sum(F.col("p") * F.col("target")).alias("tp"), F.sum("p").alias("pp"),
                F.sum("target").alias("ap")).first())
    tp, pp, ap = (row["tp"] or 0), (row["pp"] or 0), (row["ap"] or 0)
    return {"precision": tp / pp if pp else 0.0, "recall": tp / ap if ap else 0.0,
            "true_positives": float(tp), "predicted": float(pp), "actual": float(ap)}


def train_matcher(spark: SparkSession, new_labels: DataFrame, messy: DataFrame, gazetteer: DataFrame,
                  store: str, sample_size: int = 30000, seed: int = 42) -> DataFrame:
    """One training pass: sample, merge labels, learn, save labels and model.

    Labels saved under ``store``/labels by earlier passes are merged with
    ``new_labels`` (latest label per pair wins).  The pass writes all labels as
    a new version there, the merged ones as the JSON training file, the sampled pairs offered
    for labelling, and the model; it returns one summary row.
    """
    from geoweave.operators.labels import write_training_file
    from geoweave.operators.model import save_model
    labels_path = f"{store}/labels"
    events = new_labels
    if latest_version(spark, labels_path) is not None:
        saved = read_latest(spark, labels_path)
        events = saved.unionByName(new_labels.select(*saved.columns)).distinct()
    write_version(events, labels_path, note="labels of all passes")
    events = read_latest(spark, labels_path)
    model, _ = train_model(events, messy, gazetteer)
    sampled = sample_pairs(messy, gazetteer, model, n=sample_size, seed=seed)
    sampled.write.mode("overwrite").parquet(f"{store}/sample")
    merged = merge_labels(events)
    write_training_file(merged, f"{store}/training_json")
    save_model(spark, model, f"{store}/model")
    quality = evaluate(events, model)
    counts = merged.groupBy().agg(F.count_if(F.col("label") == "match").alias("m"),
                                  F.count_if(F.col("label") == "distinct").alias("d")).first()
    return spark.createDataFrame(
        [(store, model.fingerprint, list(model.rules), int(counts["m"] or 0), int(counts["d"] or 0),
          spark.read.parquet(f"{store}/sample").count(), quality["precision"], quality["recall"])],
        "store string, fingerprint string, rules array<string>, match_pairs long, distinct_pairs long, "
        "sampled_pairs long, training_precision double, training_recall double")
