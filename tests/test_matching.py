"""Matching: address parsing, blocking, candidates, scoring, linking, model store."""

from __future__ import annotations

import itertools
import time

import pytest
from pyspark.sql import functions as F
from geoweave.functions.address import with_address_components
from geoweave.functions.text import normalize_address
from geoweave.operators.blocking import RULE_POOL, key_array
from geoweave.operators.model import STARTER_MODEL, MatchModel, load_model, save_model
from geoweave.plans import matching as mt
from geoweave.plans import training as tr

PARSE_CASES = [
    ("4049 n la keview st", {"number": "4049", "direction": "n", "street_key": "lakeview", "street_type": "st"}),
    ("11170 east mill terrace", {"number": "11170", "direction": "e", "street": "mill", "street_type": "ter"}),
    ("10043-49 w 22nd blvd", {"number_low": 10043, "number_high": 10049, "street_key": "22"}),
    ("1106-08 s st louis ave 3rd floor", {"number_high": 1108, "street": "st louis", "unit_id": "3"}),
    ("12538 n 65th ct ste 12 westmere, il 60465", {"unit_id": "12", "city": "westmere", "zip": "60465"}),
    ("100 w civic center plz lakeport il 60401", {"street": "civic center", "street_type": "plz", "city": "lakeport"}),
    ("12 s south shore dr", {"direction": "s", "street": "south shore", "street_type": "dr"}),
    ("12%20s+elm", {"number": "", "street": "12%20s+elm"}),
    ("100 n elm st milwaukee, wi 53202", {"street": "elm", "street_type": "st", "city": "milwaukee", "state": "wi", "zip": "53202"}),
    ("5 main st new york new york", {"street": "main", "city": "new york", "state": "ny"}),
    ("123456789012345678901234567890 elm st", {"street": "elm", "number_low": None}),
    ("11420 s linden ln # 5", {"unit_id": "5", "street_type": "ln"}),
    ("lakeport, il 60402", {"number": "", "number_low": None}),
    ("10187 s ridge ave montaña park, il 60494", {"street_key": "ridge", "street_type": "ave", "city": "montaña park"}),
]


@pytest.mark.parametrize("text,expected", PARSE_CASES)
def test_address_components(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    comp = with_address_components(df, normalize_address("a"), "c").select("c").first()["c"].asDict()
    for k, v in expected.items():
        assert comp[k] == v, (k, comp)


# Made-up addresses for the tests: a small gazetteer and messy texts.
GAZETTEER = [
    (1, 501, "100 N ELM ST LAKEPORT, IL 60401"), (2, 502, "102 N ELM ST LAKEPORT, IL 60401"),
    (3, 503, "100 S ELM ST LAKEPORT, IL 60401"), (4, 504, "100 N OAK AVE LAKEPORT, IL 60402"),
    (5, None, "7 W 21ST PL LAKEPORT, IL 60403"), (6, 506, "LAKEPORT, IL 60404"),
]
QUERIES = ["100 north elm street", "102 n elm", "100 s elm st", "7 w 21 pl", "100 n oak av", "", "   ",
           "999 nowhere rd", "100 n elm st", "100 n elm st"]


def _gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, "id long, address_id long, complete_address string").withColumns(
        {"longitude": F.lit(-87.6), "latitude": F.lit(41.8)})


def test_candidates_equal_brute_force_shared_keys(spark):
    model = MatchModel(tuple(RULE_POOL), STARTER_MODEL.weights, STARTER_MODEL.intercept)
    g = mt.prepare_gazetteer(_gazetteer(spark), model)
    q = mt.prepare_queries(spark.createDataFrame([(normalize_address(F.lit(x)),) for x in []] or
                                                 [(x,) for x in QUERIES], "query string")
                           .select(normalize_address("query").alias("query")), model)
    got = {(r["query"], r["gazetteer_id"]) for r in mt.query_candidates(q, g).collect()}
    qk = {r["query"]: set(r["keys"]) for r in q.collect()}
    gk = {r["gazetteer_id"]: set(r["keys"]) for r in g.collect()}
    want = {(a, b) for (a, ka), (b, kb) in itertools.product(qk.items(), gk.items()) if ka & kb}
    assert got == want
    assert ("100 north elm street", 1) in got
    assert len(got) == len(mt.query_candidates(q, g).collect())


def test_pairs_of_distinct_addresses_stand_for_all_pairs(spark):
    """Made-up rows: both tables hold the same address many times, in several spellings that normalise alike."""
    copies = [(100 + i, 600 + i, " 100  N Elm st Lakeport, IL 60401 ") for i in range(40)]
    gazetteer = spark.createDataFrame(GAZETTEER + copies, "id long, address_id long, complete_address string")
    messy = spark.createDataFrame(list(enumerate([*QUERIES, None, *["100 N ELM ST"] * 50])), "record_id long, complete_address string")
    pairs, others = mt.distinct_address_pairs(messy, gazetteer, STARTER_MODEL)
    pairs, others = [(r.record_id, r.gazetteer_id) for r in pairs.collect()], others.collect()
    records, points = ({r[side]: r.copy_of for r in others if r[side] is not None} for side in ("record_id", "gazetteer_id"))
    texts = messy.select("record_id", normalize_address("complete_address").alias("query"))
    want = {(r.record_id, r.gazetteer_id) for r in texts.join(mt.query_candidates(
        mt.prepare_queries(texts, STARTER_MODEL), mt.prepare_gazetteer(gazetteer, STARTER_MODEL)), "query").collect()}
    got = {(r, p) for r in range(messy.count()) for p in [g[0] for g in GAZETTEER + copies] if (records.get(r, r), points.get(p, p)) in set(pairs)}
    assert got == want and len(want) > 2000
    assert len(pairs) == len(set(pairs)) < 20


def test_pairs_to_label_leave_out_labelled_ones(spark):
    messy = spark.createDataFrame([(i, q, None) for i, q in enumerate(QUERIES)], "record_id long, complete_address string, address_id long")
    labels = spark.createDataFrame([("100 N Elm St", GAZETTEER[0][2]), ("100 n elm st", GAZETTEER[0][2])], "messy_address string, canonical_address string")
    chosen = lambda known: {(r.messy_address, r.gazetteer_id) for r in tr.pairs_to_label(messy, _gazetteer(spark), known, STARTER_MODEL).collect()}
    assert chosen(labels.limit(0)) - chosen(labels) == {("100 n elm st", 1)}
    assert len(chosen(labels)) > 3


def test_matching_plan_has_no_cartesian_product_or_python(spark):
    model = STARTER_MODEL
    q = mt.prepare_queries(spark.createDataFrame([(x,) for x in QUERIES], "query string"), model)
    plan = mt.best_matches(q, mt.prepare_gazetteer(_gazetteer(spark), model), model)._jdf \
        .queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_only_wanted_matches_are_ranked(spark):
    """The same matches as when all pairs are ranked first."""
    q = mt.prepare_queries(spark.createDataFrame([(x,) for x in QUERIES], "query string"), STARTER_MODEL)
    g = mt.prepare_gazetteer(_gazetteer(spark), STARTER_MODEL)
    rows = lambda df: sorted(map(tuple, df.collect()))
    every, wanted = mt.best_matches(q, g, STARTER_MODEL), mt.best_matches(q, g, STARTER_MODEL, wanted=lambda confidence: confidence > 0.8)
    assert rows(wanted) == rows(every.where("confidence > 0.8")) != rows(every)


def test_link_keeps_existing_links_and_is_stable(spark):
    messy = spark.createDataFrame(
        [(i, q, None, None) for i, q in enumerate(QUERIES)] + [(100, "100 n elm st", 999, 0.85)],
        "record_id long, complete_address string, address_id long, match_confidence double")
    g = _gazetteer(spark)
    linked, matches = mt.link_records(messy, g, STARTER_MODEL)
    rows = {r["record_id"]: r for r in linked.collect()}
    assert len(rows) == messy.count()
    assert rows[100]["address_id"] == 999 and rows[100]["match_confidence"] == 0.85
    assert rows[0]["address_id"] == 501 and rows[8]["address_id"] == 501 and rows[9]["address_id"] == 501
    assert rows[5]["address_id"] is None and rows[6]["address_id"] is None and rows[7]["address_id"] is None
    for r in rows.values():
        if r["record_id"] != 100 and r["address_id"] is not None:
            assert 0.8 < r["match_confidence"] <= 1.0
    again, _ = mt.link_records(linked, g, STARTER_MODEL)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, linked.collect()))
    assert matches.where(F.col("confidence") <= 0.8).count() == 0


def test_model_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/model"
    save_model(spark, STARTER_MODEL, path)
    back = load_model(spark, path)
    assert back == STARTER_MODEL and back.fingerprint == STARTER_MODEL.fingerprint


def test_rules_are_learned_until_no_match_is_left(spark):
    """One match needs a rule that makes 300 pairs per address, a twelfth of all."""
    streets = [f"{a}{b}{c}" for a in "bcdfghjklm" for b in "aeiou" for c in "nprstvxz"]
    rows = [f"100 {s}" for s in streets[:300]] + [f"{1000 + i} {streets[i % 400]}" for i in range(3400)]
    gazetteer = spark.createDataFrame([(a,) for a in rows], "complete_address string")
    messy = spark.createDataFrame([("100 oak",)], "complete_address string")
    labels = spark.createDataFrame([("100 oak", "100 zebra", "match", 1, 1, 1)],
                                   "messy_address string, canonical_address string, label string, round int, labelled_at int, label_id int")
    rules, stats = tr.learn_blocking_rules(labels, messy, gazetteer)
    assert rules == ["num"] and stats.where("rule = 'num'").first()["pairs_per_record"] == 300
    assert tr.learn_blocking_rules(labels, messy, gazetteer, tried=rules)[0] == []


def test_neighbouring_numbered_streets_need_no_coarse_rule(spark):
    """Rules by number alone would pair the address with 300 others to find the next street."""
    streets = [f"{a}{b}{c}" for a in "bcdfghjklm" for b in "aeiou" for c in "nprstvxz"]
    rows = [f"100 n {s} st" for s in streets[:300]] + [f"{1000 + i} n {streets[i % 400]} st" for i in range(3400)]
    gazetteer = spark.createDataFrame([(a,) for a in rows], "complete_address string")
    messy = spark.createDataFrame([("100 n oak st",)], "complete_address string")
    labels = spark.createDataFrame([("100 n 2nd st", "100 n 1st st", "match", 1, 1, 1), ("100 n 7th st", "100 n 6th st", "match", 1, 1, 2)],
                                   "messy_address string, canonical_address string, label string, round int, labelled_at int, label_id int")
    assert sorted(tr.learn_blocking_rules(labels, messy, gazetteer)[0]) == ["num_dir_half", "num_dir_half_up"]


def test_rules_within_others_add_no_keys_to_the_search(spark):
    rules = ("num_dir_sdx", "num_st1", "num_zip", "num_st3_type")
    texts = spark.createDataFrame([(q.lower(),) for q in QUERIES if q], "query string")
    found = {}
    for chosen in (rules, ("num_st1", "num_zip")):
        model = MatchModel(chosen)
        queries, gazetteer = mt.prepare_queries(texts, model), mt.prepare_gazetteer(_gazetteer(spark), model)
        assert queries.agg(F.max(F.size("keys"))).first()[0] <= 2
        found[chosen] = sorted(map(tuple, mt.query_candidates(queries, gazetteer).select("query", "gazetteer_id").collect()))
    every = lambda df, text, comp: with_address_components(df, text, comp).withColumn("keys", key_array(rules, F.col(comp)))
    points = _gazetteer(spark).select(F.col("id").alias("gazetteer_id"), normalize_address("complete_address").alias("text"))
    whole = mt.query_candidates(every(texts.distinct(), "query", "q_comp"), every(points, "text", "g_comp"))
    assert found[rules] and len(set(map(str, found.values()))) == 1
    assert found[rules] == sorted(map(tuple, whole.select("query", "gazetteer_id").collect()))


def test_pairs_of_a_rule_are_counted_without_a_join(spark, monkeypatch):
    """Two addresses on one side meet three on the other by number, and one of them by street too."""
    messy = spark.createDataFrame([("100 n elm st",), ("100 n oak st",), ("100 n oak st",), (None,)], "complete_address string")
    gazetteer = spark.createDataFrame([("100 n elm st",), ("100 n ash st",), ("100 s fir ave",), ("7 s fir ave",)], "complete_address string")
    monkeypatch.setattr(type(messy), "join", None)
    got = {r["rule"]: tuple(r)[1:] for r in tr.rule_pair_costs(messy, gazetteer).collect()}
    assert got["num"] == (6, 3.0, 0.75) and got["num_st3"] == (1, 0.5, 0.125) and got["num_zip"] == (0, 0.0, 0.0)


def test_key_array_skips_blank_components(spark):
    df = spark.createDataFrame([("lakeport, il 60402",)], "a string")
    keys = with_address_components(df, "a", "c").select(key_array(list(RULE_POOL), F.col("c")).alias("k")).first()["k"]
    assert all(not k.startswith("num") for k in keys)


def test_hot_address_links_every_copy_alike(spark):
    # Made-up records: one address holds a third of the rows, with blank and linked rows mixed in.
    hot = [(i, "  100 N ELM ST  LAKEPORT, IL", None, None) for i in range(60)]
    rest = [(100 + i, q, None, None) for i, q in enumerate(QUERIES * 12)]
    linked = [(1000 + i, "102 n elm st", 502, 0.9) for i in range(60)]
    messy = spark.createDataFrame(hot + rest + linked,
                                  "record_id long, complete_address string, address_id long, match_confidence double")
    out, _ = mt.link_records(messy, _gazetteer(spark), STARTER_MODEL)
    rows = {r["record_id"]: r for r in out.collect()}
    assert len(rows) == messy.count()
    hot_links = {(rows[i]["address_id"], rows[i]["match_confidence"]) for i in range(60)}
    assert len(hot_links) == 1 and next(iter(hot_links))[0] == 501
    assert all(rows[1000 + i]["address_id"] == 502 and rows[1000 + i]["match_confidence"] == 0.9 for i in range(60))


def test_address_of_very_many_words(spark):
    """Words between the ends of a long text are street, whatever they are, and cost little."""
    middle = "elm st apt 5 " * 25_000
    df = spark.createDataFrame([(f"12 N {middle}Oak Ave Apt 7 New York, NY 10001",)], "a string")
    parsed = with_address_components(df, normalize_address("a"), "c").select("c.*")
    start = time.monotonic()
    row = parsed.first()
    assert time.monotonic() - start < 20
    assert (row.number, row.direction, row.street, row.street_type, row.unit_id, row.city, row.state, row.zip) == ("12", "n", middle + "oak", "ave", "7", "new york", "ny", "10001")
