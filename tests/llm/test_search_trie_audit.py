"""Nearest neighbours, conversation trie and source audit against brute-force versions.

All texts, conversations and vectors here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.llm import bpe, conversation_trie, nearest, source_divergence


def test_texts_are_encoded_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    both = docs.select("doc_id", bpe.encode_and_decode("text").alias("t")).select("doc_id", F.size("t.ids").alias("n"), F.sha2(F.col("t.decoded").cast("binary"), 256).alias("d"))
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("token_ids_and_text(") == 1
    assert [r.n for r in both.orderBy("doc_id").collect()] == [2, 0]


# --- nearest neighbours

def brute_neighbours(rows, asked, k):
    vectors = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    for q in asked & set(vectors):
        yield q, sorted((i for i in vectors if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:k]


def test_few_vectors_give_exact_neighbours(spark):
    """Small whole numbers, so that many products tie; copies, lengths of all kinds, and rows that take no part."""
    draw = random.Random(3)
    rows = [(i, [float(draw.randrange(-3, 4)) for _ in range(6)]) for i in range(120)] + [(200 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(60)]
    rows += [(900, None), (901, []), (902, [0.0] * 6), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("inf")] + [1.0] * 5), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 5, 1) for i, v in rows], "id long, vector array<double>, rep int, rank int")
    got = defaultdict(list)
    for r in nearest.nearest(df.where("id % 10 = 0"), df, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.id)
        assert r["rank"] == len(got[r.query_id])
    assert got == dict(brute_neighbours([r for r in rows if r[0] is not None], {i for i, _ in rows if i is not None and i % 10 == 0}, 7))


@pytest.mark.parametrize("clusters", [0, 40])
def test_most_neighbours_are_found_among_many(spark, clusters):
    """Directions without any order, and clusters of them; lengths differ."""
    draw = np.random.default_rng(4)
    x = draw.normal(size=(6000, 24)) * draw.uniform(0.5, 1.5, (6000, 1))
    if clusters:
        x = draw.normal(size=(clusters, 24))[draw.integers(0, clusters, 6000)] * 2 + x * 0.3
    df = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    got = defaultdict(dict)
    for r in nearest.nearest(df.where("id % 60 = 0"), df, 20).collect():
        got[r.query_id][r.id] = r.score
    hits = 0
    for q in range(0, 6000, 60):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert len(got[q]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in got[q].items())
        hits += len(set(np.argsort(-scores)[:20]) & set(got[q]))
    assert hits >= 0.9 * 20 * 100


def test_neighbours_are_sought_without_sending_vectors_around_many_times(spark, monkeypatch):
    """A vector goes to one task for each group of queries, whatever lists it and the queries touch."""
    monkeypatch.setattr(nearest, "LEAST_SHARE", 500)
    monkeypatch.setattr(nearest, "HELD_QUERIES", 250)
    dealt, deal = [], nearest.deal
    monkeypatch.setattr(nearest, "deal", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    x = np.random.default_rng(8).normal(size=(4000, 16))
    df = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    found = nearest.nearest(df.where("id % 10 = 0"), df, 5).groupBy("query_id").count().collect()
    assert len(found) == 400 and all(r["count"] == 5 for r in found)
    shares = min(9, spark.sparkContext.defaultParallelism)
    assert {r.searched: r["count"] for r in dealt[0].groupBy("searched").count().collect()} == {True: 2 * 4000, False: shares * 400}


def test_no_vectors_have_no_neighbours(spark):
    none = spark.createDataFrame([], "id long, vector array<float>")
    assert nearest.nearest(none, none, 3).count() == 0


# --- conversation trie

def brute_trie(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved, out = {}, {}, set()
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in children[n]) if children[n] else 1
        saved[n] = sum(saved[k] for k in children[n]) + ((len(members[n]) - 1) * len(n[-1][1]) if n else 0)
        out.add((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                 hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()))
    return out


def test_trie_equals_brute_force(spark, monkeypatch):
    """Conversations of 0 to 40 turns that part inside blocks, at their ends and nowhere; ids on both sides of zero."""
    monkeypatch.setattr(conversation_trie, "BUSY", 3)
    draw = random.Random(9)
    stems = [tuple((draw.choice(["user", ""]), draw.choice(["é", "hi", "", "a b"])) for _ in range(40)) for _ in range(4)]
    conversations = {}
    for c in range(-40, 200):
        stem = draw.choice(stems)
        conversations[c] = stem[:draw.choice([1, 7, 8, 9, 16, 17, 40])] + tuple(("user", draw.choice("xyz")) for _ in range(draw.randrange(3)))
    rows = [(c, t, role or None, text or None, 1) for c, turns in conversations.items() for t, (role, text) in zip([None, *range(1, 50)], turns)]
    draw.shuffle(rows)
    turns = conversation_trie.list_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))
    turns = turns.union(spark.createDataFrame([(500, None), (501, [])], "conv_id long, turns array<struct<key: binary, chars: bigint>>"))
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns.repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_trie(conversations | {500: (), 501: ()})


def test_no_conversations_have_no_trie(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.list_turns(none)).count() == 0


# --- source audit

def test_audit_equals_plain_counting(spark, scratch_dir):
    """Words around the least number of documents, null columns, a source without words, and a language with rare words only."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcé漢") for _ in range(draw.choice([1, 2, 5, 6, 7, 12, 13, 30]))) for _ in range(60)] + ["internationalisation", "international", "INTERN"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(30))) + draw.choice(["", ".", " 12"]), draw.choice(["en", None]), draw.choice(["a", "b", "ü", None]), 1) for _ in range(500)]
    rows += [(None, "en", "silent", 1), ("", "fr", "a", 1), ("rare words", "fr", "b", 1), ("word " * 50_000, "en", "long", 1)] + [("same text", "de", "a", 1)] * 40
    docs = spark.createDataFrame(rows, "text string, lang string, source string, value int").repartition(4)
    path = f"{scratch_dir}/audited"
    docs.write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/*.parquet'")
    want = con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in source_divergence.audit_sources(docs).collect()]
    assert len(got) == len(want) and set(got) == set(want) and {r[1] for r in got} >= {"silent", "", "ü"}


def test_no_documents_have_no_audit(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
