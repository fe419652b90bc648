"""Further rounds of linking for records that the first could not link.

What stays unlinked differs from the rest: a wrong direction, a number that is a
little off, a misspelt street.  A scorer fitted on all labels takes such pairs
for different places.  Each further round therefore looks for candidates by a
wider blocking rule and learns anew, from how the unlinked records agree with
their candidates, what agreement in each part of an address is worth.  Of the
labels, only the pairs known to be distinct go on counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.address import with_address_components
from geoweave.functions.text import normalize_address
from geoweave.operators.agreement import LEVELS, AgreementWeights, agreement_levels, count_patterns, learn_weights, level_shares
from geoweave.operators.blocking import key_array, search_rules
from geoweave.operators.candidates import candidate_pairs
from geoweave.operators.links import apply_links
from geoweave.operators.model import MatchModel
from geoweave.plans.matching import LINK_THRESHOLD, link_records
from geoweave.plans.training import parsed_labels
from geoweave.session import scratch_path

# Blocking rules of each round after the first.
ROUND_RULES = (("num_st1", "num_sdx"), ("num_stl3",))
# A round that would link a smaller share of the unlinked rows has found no kind of match of its own.
LEAST_LINKED = 0.01


@dataclass(frozen=True)
class Round:
    """What a round learned: it can link other records the same way."""
    rules: tuple[str, ...]
    weights: AgreementWeights


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compare_unlinked(records: DataFrame, gazetteer: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """(query, gazetteer_id, address_id, text, points, levels): candidates of every address that still lacks a link.

    Gazetteer rows with the same text are one candidate, by the smallest id; ``points`` counts them.
    """
    texts = records.where("address_id is null").select(normalize_address("complete_address").alias("query")).where("query <> ''").distinct()
    places = (gazetteer.where("address_id is not null").select("id", "address_id", normalize_address("complete_address").alias("text"))
              .groupBy("text").agg(F.min(F.struct("id", "address_id")).alias("point"), F.count("*").alias("points"))
              .select(F.col("point.id").alias("gazetteer_id"), "point.address_id", "text", "points"))
    keyed = lambda df, text, parsed: with_address_components(df, text, parsed).withColumn("keys", key_array(search_rules(rules), F.col(parsed)))
    pairs = candidate_pairs(keyed(texts, "query", "q_comp"), keyed(places, "text", "g_comp"), "query", "gazetteer_id")
    return pairs.select("query", "gazetteer_id", "address_id", "text", "points", agreement_levels(F.col("q_comp"), F.col("g_comp")).alias("levels"))


def count_alike(candidates: DataFrame) -> DataFrame:
    """(query, levels, places, pairs, gazetteer_id): how many candidates of an address agree with it alike, and the smallest id among them.

    There are few ways to agree, so this stays small where addresses have many candidates.
    """
    return candidates.groupBy("query", "levels").agg(F.count("*").alias("places"), F.sum("points").alias("pairs"), F.min("gazetteer_id").alias("gazetteer_id"))


def convincing_places(alike: DataFrame, points: DataFrame, weights: AgreementWeights, threshold: float) -> DataFrame:
    """What ``pick_places`` returns, from counted candidates and the ``points`` (gazetteer_id, address_id)."""
    odds = alike.select("query", "places", "gazetteer_id", weights.odds(F.col("levels")).alias("odds"))
    best = odds.groupBy("query").agg(F.sum(F.col("odds") * F.col("places")).alias("all"), F.max(F.struct("odds", F.negate("gazetteer_id").alias("id"))).alias("best"))
    found = best.select(F.col("query").alias("_query"), F.negate("best.id").alias("gazetteer_id"),
                        F.round(F.col("best.odds") / (1 + F.col("all")), 6).alias("winner_confidence")).where(F.col("winner_confidence") > threshold)
    addresses = points.groupBy("gazetteer_id").agg(F.min("address_id").alias("winner_address_id"))
    return found.join(addresses, "gazetteer_id").select("_query", "gazetteer_id", "winner_address_id", "winner_confidence")


def pick_places(pairs: DataFrame, weights: AgreementWeights, threshold: float) -> DataFrame:
    """(_query, gazetteer_id, winner_address_id, winner_confidence) of every address with one convincing candidate.

    An address is at one place at most, so its candidates share one
    confidence: two that look equally good leave at most half to each.
    Gazetteer rows with the same text count as one place.
    """
    places = pairs.groupBy("query", "text").agg(F.first("levels").alias("levels"), F.min("gazetteer_id").alias("gazetteer_id"), F.count("*").alias("points"))
    return convincing_places(count_alike(places), pairs.select("gazetteer_id", "address_id"), weights, threshold)


def apply_winners(records: DataFrame, winners: DataFrame) -> DataFrame:
    """Records with new links and the ``gazetteer_id`` of these; rows linked before or without an address never enter the join."""
    keyed = records.withColumn("_query", F.when(F.col("address_id").isNull(), F.nullif(normalize_address("complete_address"), F.lit(""))))
    done = keyed.where("_query is null").withColumn("gazetteer_id", F.lit(None).cast("long"))
    return apply_links(keyed.where("_query is not null"), winners, "_query").unionByName(done).drop("_query")


def relink_unmatched(labels: DataFrame, messy: DataFrame, gazetteer: DataFrame, model: MatchModel,
                     target_unlinked: float = 0.05, threshold: float = LINK_THRESHOLD) -> tuple[DataFrame, list[Round]]:
    """(``messy`` with the links of all rounds, what each further round learned).

    The first round links with ``model``.  Each further one learns from the
    rows still unlinked, starting from how labelled pairs agree, and links
    those with a convincing candidate.  Rounds end when no more than
    ``target_unlinked`` of all rows lack a link, when one finds hardly any, or
    when no rule is left.  Links never change once made.  Column
    ``link_round`` tells the round of each: 0 for links that were there before,
    null for rows without one.
    """
    named = lambda df, number: df.withColumn("link_round", F.coalesce("link_round", F.when(F.col("address_id").isNotNull(), number)))
    current = messy.withColumn("link_round", F.when(F.col("address_id").isNotNull(), 0))
    current = _stored(named(link_records(current, gazetteer, model)[0], 1), "relinked")
    labelled = parsed_labels(labels).select("target", agreement_levels(F.col("q_comp"), F.col("g_comp")).alias("l"))
    same, distinct = (count_patterns(labelled.where(F.col("target") == kind).select("l.*")) for kind in (1, 0))
    points = gazetteer.where("address_id is not null").select(F.col("id").alias("gazetteer_id"), "address_id")
    rounds = []
    for number, rules in enumerate(ROUND_RULES, 2):
        rows, unlinked = current.agg(F.count("*"), F.count_if(F.col("address_id").isNull())).first()
        if unlinked <= target_unlinked * rows:
            break
        alike = _stored(count_alike(compare_unlinked(current, gazetteer, rules)), "alike-candidates")
        patterns = alike.select("levels.*", "pairs").groupBy(*LEVELS).agg(F.sum("pairs").alias("pairs")).toPandas()
        weights = learn_weights(patterns, level_shares(same), level_shares(distinct), distinct=distinct, match_share=0.5)
        learned = Round(rules, weights)
        linked = _stored(named(apply_winners(current, convincing_places(alike, points, learned.weights, threshold)).drop("gazetteer_id"), number), "relinked")
        if linked.where(F.col("link_round") == number).count() < LEAST_LINKED * unlinked:
            break
        current = linked
        rounds.append(learned)
    return current, rounds
