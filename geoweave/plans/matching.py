"""Matching addresses to the gazetteer: block, pair, score, keep the best.

The unit of matching is a distinct normalised address text.  Records and
requests are reduced to their distinct texts before blocking, matched once,
and the answers joined back.  Identical texts always get identical answers,
and an address shared by a large share of the records costs one match, not
one per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.functions.address import with_address_components
from geoweave.functions.text import normalize_address
from geoweave.operators.blocking import RULE_POOL, block_key_rows, key_array, search_rules
from geoweave.operators.candidates import candidate_pairs, top_n
from geoweave.operators.links import apply_links
from geoweave.operators.model import MatchModel
from geoweave.operators.scoring import compared_parts, feature_struct, logistic_score
from geoweave.operators.versions import latest_version, read_latest, write_version
from geoweave.session import spread

LINK_THRESHOLD = 0.8        # a link needs confidence strictly above this
GEOCODE_THRESHOLD = 0.75    # geocoding returns matches at or above this
TOP_N = 5


def prepare_gazetteer(gazetteer: DataFrame, model: MatchModel) -> DataFrame:
    """Gazetteer rows with parsed components and block keys: parsed once."""
    return _key_points(spread(gazetteer.select(F.col("id").alias("gazetteer_id"), "address_id", "complete_address")), model)


def _key_points(points: DataFrame, model: MatchModel) -> DataFrame:
    texts = points.withColumn("complete_address", normalize_address("complete_address"))
    return (with_address_components(texts, "complete_address", "g_comp").drop("complete_address")
            .withColumn("keys", key_array(search_rules(model.rules), F.col("g_comp"))))


def prepare_queries(texts: DataFrame, model: MatchModel, text_col: str = "query") -> DataFrame:
    """Distinct normalised texts with components and block keys.

    A blank text parses to no components and so gets no keys; it is left to
    fall out at the key explode rather than filtered here, because a filter
    on the text would be pushed into the scan and normalise every row twice.
    """
    distinct = texts.select(F.col(text_col).alias("query")).distinct()
    return (with_address_components(distinct, "query", "q_comp")
            .withColumn("keys", key_array(search_rules(model.rules), F.col("q_comp"))))


def query_candidates(queries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(query, gazetteer_id) pairs sharing a block key, with what features compare of both parses."""
    slim = lambda df, comp: df.select(*[compared_parts(c) if c == comp else c for c in df.columns])
    return candidate_pairs(slim(queries, "q_comp"), slim(gazetteer, "g_comp"), "query", "gazetteer_id")


def distinct_address_pairs(records: DataFrame, gazetteer: DataFrame, model: MatchModel) -> tuple[DataFrame, DataFrame]:
    """(candidate pairs of distinct addresses with both parses, the copies of these addresses).

    Each address stands for all rows that hold it once normalised, by the
    smallest id among them.  Copies are the other rows, with this id as
    ``copy_of``, in ``record_id`` or ``gazetteer_id`` for their table.  So every
    pair of rows that share a block key follows, but an address that many
    rows hold on both sides is compared once.
    """
    def side(rows: DataFrame, name: str, comp: str) -> tuple[DataFrame, DataFrame]:
        texts = spread(rows.select(F.col(name), "complete_address")).select(name, F.nullif(normalize_address("complete_address"), F.lit("")).alias("text"))
        first = texts.groupBy("text").agg(F.min(name).alias("first"))
        copies = texts.join(first, "text").where(F.col(name) != F.col("first")).select(name, F.col("first").alias("copy_of"))
        parsed = with_address_components(first, "text", comp).withColumn("keys", key_array(search_rules(model.rules), F.col(comp)))
        return parsed.select(F.col("first").alias(name), compared_parts(comp), "keys"), copies

    queries, record_copies = side(records, "record_id", "q_comp")
    points, point_copies = side(gazetteer.withColumnRenamed("id", "gazetteer_id"), "gazetteer_id", "g_comp")
    return candidate_pairs(queries, points, "record_id", "gazetteer_id"), record_copies.unionByName(point_copies, allowMissingColumns=True)


def pair_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("features", feature_struct(F.col("q_comp"), F.col("g_comp")))


def score_pairs(pairs: DataFrame, model: MatchModel) -> DataFrame:
    feats = feature_struct(F.col("q_comp"), F.col("g_comp"))
    return pairs.withColumn("confidence", logistic_score(model.weights, model.intercept, feats))


def best_matches(queries: DataFrame, gazetteer: DataFrame, model: MatchModel,
                 n: int = TOP_N, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """Top ``n`` gazetteer rows per query text: (query, rank, gazetteer_id, address_id, confidence).

    ``wanted`` tells by their confidence which matches count, such as those above
    a threshold.  There are far fewer of them than pairs, so only they are ranked.
    """
    scored = score_pairs(query_candidates(queries, gazetteer), model).select("query", "gazetteer_id", "address_id", "confidence")
    if wanted is not None:
        # A filter on a generated column stays behind the join; within it, pairs would be scored twice.
        scored = (scored.select("query", "gazetteer_id", "address_id", F.explode_outer(F.array("confidence")).alias("confidence"))
                  .where(wanted(F.col("confidence"))))
    return top_n(scored, "query", n).select("query", "rank", "gazetteer_id", "address_id", "confidence")


def record_block_keys(messy: DataFrame, model: MatchModel) -> DataFrame:
    """Sorted block keys and the address of each unlinked record with an address."""
    pending = (spread(messy.where(F.col("address_id").isNull() & F.col("complete_address").isNotNull()))
               .select("record_id", "complete_address", normalize_address("complete_address").alias("_text")))
    return (with_address_components(pending, "_text", "_c")
            .select("record_id", "complete_address", key_array(model.rules, F.col("_c")).alias("block_keys")))


def gazetteer_block_keys(gazetteer: DataFrame, model: MatchModel) -> DataFrame:
    """(block_key, id) rows of the gazetteer under ``model``."""
    g = spread(gazetteer.select("id", normalize_address("complete_address").alias("_text")))
    return block_key_rows(with_address_components(g, "_text", "c"), "id", "c", model.rules)


def block_size_profile(messy: DataFrame, gazetteer: DataFrame, model: MatchModel) -> DataFrame:
    """Per block key: pending messy texts, gazetteer rows and their product.

    Both sides are counted per key before the join (partial aggregation),
    so the profile never builds a pair.
    """
    texts = (spread(messy.where(F.col("address_id").isNull()).select("complete_address"))
             .select(normalize_address("complete_address").alias("query")))
    every_key = key_array(model.rules, F.col("q_comp"))
    q = (prepare_queries(texts, model).withColumn("keys", every_key).select(F.explode_outer("keys").alias("block_key"))
         .where(F.col("block_key").isNotNull())
         .groupBy("block_key").agg(F.count(F.lit(1)).alias("messy_count")))
    g = (gazetteer_block_keys(gazetteer, model)
         .groupBy("block_key").agg(F.count(F.lit(1)).alias("gazetteer_count")))
    return (q.join(g, "block_key", "full")
            .select("block_key", F.coalesce("messy_count", F.lit(0)).alias("messy_count"),
                    F.coalesce("gazetteer_count", F.lit(0)).alias("gazetteer_count"))
            .withColumn("pair_count", F.col("messy_count") * F.col("gazetteer_count"))
            .withColumn("rule", F.split("block_key", r"\|")[0]))


def update_block_index(gazetteer: DataFrame, model: MatchModel, root: str) -> DataFrame:
    """Bring the stored block index under ``root`` up to date and return it as a prepared gazetteer.

    Every stored row has a fingerprint of the gazetteer row that it was made
    from, and of the model.  Only new and changed rows are parsed and keyed; under another
    model all are.  The index is written as a new version, so a stopped update leaves the old one.
    """
    spark = gazetteer.sparkSession
    source = F.xxhash64(F.coalesce(F.col("address_id").cast("string"), F.lit("none")), "complete_address")
    mark = lambda keyed: keyed.withColumn("model_fingerprint", F.lit(model.fingerprint))
    points = gazetteer.select(F.col("id").alias("gazetteer_id"), "address_id", "complete_address", source.alias("fingerprint"))
    if latest_version(spark, root) is None:
        index = mark(_key_points(spread(points), model))
    else:
        stored = read_latest(spark, root).where(F.col("model_fingerprint") == model.fingerprint)
        same = ["gazetteer_id", "fingerprint"]
        changed = points.join(stored.select(*same), same, "left_anti").select(*points.columns)
        index = stored.join(points.select(*same), same, "left_semi").unionByName(mark(_key_points(changed, model)))
    write_version(index, root, note=f"block index under model {model.fingerprint}")
    return read_latest(spark, root).drop("fingerprint", "model_fingerprint")


def link_records(records: DataFrame, gazetteer: DataFrame, model: MatchModel,
                 key: str = "record_id", address_col: str = "complete_address",
                 threshold: float = LINK_THRESHOLD, n: int = TOP_N,
                 prepared: DataFrame | None = None,
                 matches_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Link unlinked records; returns (records with links, top-n matches above threshold).

    Rows already linked keep address_id and match_confidence.  An unlinked
    row takes the rank-1 match when its confidence is strictly above
    ``threshold``.  Only gazetteer rows with an address id can be linked to.
    ``prepared`` is the gazetteer's block index for this model.  With
    ``matches_path``, the matches of each distinct text are written there, and
    both results are read from them, so the matching runs once.
    """
    if prepared is not None:
        g = prepared.where(F.col("address_id").isNotNull())
    else:
        g = prepare_gazetteer(gazetteer.where(F.col("address_id").isNotNull()), model)
    # Blank addresses get no text key: they cannot match and would otherwise
    # all meet in one reducer.
    with_text = spread(records).withColumn("_query", F.when(
        F.col("address_id").isNull(), F.nullif(normalize_address(address_col), F.lit(""))))
    texts = with_text.where(F.col("_query").isNotNull()).select(F.col("_query").alias("query"))
    matches = best_matches(prepare_queries(texts, model), g, model, n, lambda confidence: confidence > threshold)
    if matches_path is not None:
        matches.write.mode("overwrite").parquet(matches_path)
        matches = records.sparkSession.read.schema(matches.schema).parquet(matches_path)
    winners = matches.where(F.col("rank") == 1).select(
        F.col("query").alias("_query"), "gazetteer_id",
        F.col("address_id").alias("winner_address_id"), F.col("confidence").alias("winner_confidence"))
    # Only rows waiting for a link join the winners; rows already linked have
    # no text key and pass straight through, so they never meet in one
    # reducer as a block of null keys.
    pending = with_text.where(F.col("_query").isNotNull())
    done = with_text.where(F.col("_query").isNull())
    linked = (apply_links(pending, winners, "_query")
              .unionByName(done.withColumn("gazetteer_id", F.lit(None).cast("long")))
              .drop("_query", "gazetteer_id"))
    record_matches = (with_text.where(F.col("_query").isNotNull()).select(key, "_query")
                      .join(matches.withColumnRenamed("query", "_query"), "_query")
                      .select(F.col(key).alias("messy_id"), F.col("gazetteer_id").alias("canonical_id"),
                              "confidence", "rank"))
    return linked, record_matches


def geocode_texts(texts: DataFrame, gazetteer: DataFrame, model: MatchModel,
                  threshold: float = GEOCODE_THRESHOLD, n: int = TOP_N,
                  prepared: DataFrame | None = None) -> DataFrame:
    """Up to ``n`` gazetteer matches at or above ``threshold`` of each distinct normalised text.

    ``texts`` has the column query.  Returns (query, rank, gazetteer_id,
    confidence); ranks count from 1 in confidence order, ties to the lower id.
    """
    g = prepare_gazetteer(gazetteer, model) if prepared is None else prepared
    return (best_matches(prepare_queries(texts, model), g, model, n, lambda confidence: confidence >= threshold)
            .select("query", "rank", "gazetteer_id", "confidence"))


def rule_names_valid(rules) -> bool:
    return all(r in RULE_POOL for r in rules)
