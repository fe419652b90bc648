"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, secrets and urls here are made up for the tests.
"""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geoweave.llm import bpe, contamination, host_trust, language, line_chunks, near_duplicates, secret_scan, top_k, toxicity, warc

DOCS = "doc_id long, text string, removed int"
ODD_TEXTS = [None, "", " ", "\n", "12 %&", "é", "a b", "a b", "word " * 20_000, "a<|endoftext|>b"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, wordless, repeated and very long texts; a null id; a column named as an operator's own."""
    rows = [(i, t, 7) for i, t in enumerate(ODD_TEXTS)] + [(None, "a b", 7), (2, " ", 7)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_tokens_equal_the_library(spark, odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.default_tokenizer())
    draw = random.Random(1)
    texts = ["".join(draw.choice("aabtheing ' sré0<|>\tΣ漢😀") for _ in range(draw.randrange(1, 50))) for _ in range(500)]
    df = odd.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text, ids, decoded in df.withColumn("ids", bpe.encode("text")).withColumn("decoded", bpe.decode("ids")).collect():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert list(ids) == want and decoded == library.decode(want, skip_special_tokens=False)


def test_near_duplicates_equal_brute_force(spark, odd):
    draw = random.Random(2)
    rows = []
    for group in range(12):
        words = [draw.choice("abcdefghijklmnop") * 2 + str(draw.randrange(40)) for _ in range(60)]
        for _ in range(6):
            changed = [w if draw.random() > 0.03 else "x" for w in words]
            rows.append((100 + len(rows), " ".join(changed), 0))
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.split()) else set() for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(odd.union(spark.createDataFrame(rows, DOCS))).collect()}
    assert {i: got[i].component_id for i in sets} == root
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert got[0].component_id == 0 and got[1].component_id == 1 and got[7].component_id == 6


def test_bucket_of_many_groups_loses_no_link(spark):
    """Texts that share much of one template, in many groups that are near copies only among themselves."""
    draw = random.Random(5)
    template = [f"w{i}" for i in range(120)]
    texts = []
    for group in range(30):
        base = template[:95] + [f"g{group}-{i}" for i in range(25)]
        for copy in range(4):
            words = list(base)
            for _ in range(2):
                words[draw.randrange(len(words))] = f"c{group}-{copy}"
            texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    assert 1 < len(set(root)) < len(texts)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(root))


def test_contamination_finds_exact_passages_only(spark, odd):
    passage = " ".join(f"term{i}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, "Short one"), (3, None), (4, "")], "item_id long, text string")
    docs = odd.union(spark.createDataFrame([(50, "x " + passage.upper() + " y", 0), (51, " ".join(passage.split()[::-1]), 0), (52, "a short, one.", 0)], DOCS))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.contaminated_documents(docs, items).collect()}
    assert got[50] == (16, 14, ["1"]) and got[51] == (14, 0, []) and got[52] == (3, 2, ["2"]) and got[0] == (0, 0, [])
    near = contamination.find_passages(docs, items, near=True).where("not exact")
    assert {r.doc_id for r in near.select("doc_id").collect()} >= {51}


def test_repeated_chunks_go_but_first_stays(spark, odd):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = odd.union(spark.createDataFrame([(20, "top\n" + passage + "\nend", 0), (21, "other\n" + passage, 0), (22, "short\nline", 0)], DOCS))
    out = line_chunks.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "removed", "removed_chunks"]
    got = {r.doc_id: r for r in out.collect()}
    assert passage in got[20].text and got[21].text == "other" and got[22].text == "short\nline"
    assert got[0].text is None and got[8].text == ODD_TEXTS[8] and out.count() == docs.count()


def test_repeated_passages_of_short_lines_equal_brute_force(spark):
    """Shared runs of 2 to 12 lines between lines of their own; a few texts repeat a passage within themselves."""
    draw = random.Random(8)
    own = lambda n: [" ".join(f"{draw.choice('abcdef')}{draw.randrange(10 ** 6)}" for _ in range(draw.randrange(1, 30))) for _ in range(n)]
    shared = [own(draw.randrange(2, 13)) for _ in range(12)]
    texts = [own(draw.randrange(3)) + draw.choice(shared) + own(draw.randrange(3)) + draw.choice(shared)[draw.randrange(2):] + own(draw.randrange(3)) for _ in range(60)]
    texts.append(["la la la la la"] * 40)
    places, want = {}, []
    for d, lines in enumerate(texts):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(x.split()) for x in lines[a:b]) > 50:
                    first = places.setdefault(tuple(lines[a:b]), (d, b))
                    if first[0] < d or first[1] <= a:
                        gone.update(range(a, b))
        want.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    docs = spark.createDataFrame([(d, "\n".join(x)) for d, x in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_chunks.remove_repeats(docs.repartition(5)).collect()} == dict(enumerate(want))


def test_passages_without_spaces_and_blank_lines(spark):
    han = ["".join(chr(0x4E00 + 40 * k + i) for i in range(20)) for k in range(3)]
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["\n".join(han), "top\n" + "\n".join(han) + "\nend", long + "\n\n" + long[::-1], "\n" + long + "\n\n" + long[::-1] + "\n", "a\n\n" + long + "\n\nb"]
    out = line_chunks.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.text, r.removed) for r in out] == [(texts[0], 0), ("top\nend", 1), (texts[2], 0), ("", 1), ("a\n\nb", 1)]


def test_secrets_in_layers():
    secret = "password=hunter22made-up"
    packed = base64.b64encode(gzip.compress(base64.b64encode(secret.encode()))).decode()
    for text in ("é " + packed + " end", r"x token%253Dabcdefgh y", "x password\\u003dabcdefgh"):
        plain, found, unread = secret_scan.find_secrets(text)
        assert not plain and [k for k, _, _ in found] == ["assign"] and not unread
    assert secret_scan.find_secrets("")[0] == []
    assert secret_scan.find_secrets("secret: token = abcdefgh")[0] == []
    assert secret_scan.find_secrets("API_key='abcdef'")[0] == [("assign", 0, 15)]


def test_secrets_in_wrapped_and_large_layers(monkeypatch):
    """The secrets are made up."""
    draw = random.Random(6)
    filler = " ".join(f"word{draw.randrange(10 ** 9)}" for _ in range(60))
    secret = "password=hunter22made-up"
    for inner in (f"{filler[:50]} {secret} {filler}".encode(), gzip.compress(f"{filler} {secret}".encode())):
        for wrapped in (base64.encodebytes(inner).decode(), base64.encodebytes(inner).decode().replace("\n", "\r\n")):
            text = "é mail:\n\n" + wrapped + "\nend of it"
            assert secret_scan.find_secrets(text) == ([], [("assign", 9, 9 + len(wrapped.rstrip()))], 0)
    for unit, size in (("word\n", 66), ("word and ", 6), ("token : ", 6)):
        if size == 6:
            monkeypatch.setattr(secret_scan, "LONGEST_RUN", 2 << 20)
        large = base64.b64encode(gzip.compress((unit * ((size << 20) // len(unit)) + secret.replace("=", " = ")).encode(), 1)).decode()
        assert secret_scan.find_secrets("x " + large)[1:] == ([("assign", 2, 2 + len(large))], 0)


def test_secrets_in_joined_archives_and_beside_control_characters():
    """The secrets are made up."""
    first, second = gzip.compress(b"nothing to see in here"), gzip.compress(b"x token=hunter22made-up")
    for data in (first + second, first + bytes(8) + second, first + second + b"not an archive", b"\x01\x02 token=hunter22made-up \x00"):
        text = base64.b64encode(data).decode()
        assert secret_scan.find_secrets("x " + text) == ([], [("assign", 2, 2 + len(text))], 0)


def test_unbroken_run_too_long_to_decode_is_reported(monkeypatch):
    monkeypatch.setattr(secret_scan, "LONGEST_RUN", 2 << 20)
    large = base64.b64encode(gzip.compress(b"Zz" * (5 << 19) + b" token=abcdefgh")).decode()
    _, found, unread = secret_scan.find_secrets(large)
    assert found == [("assign", 0, len(large))] and unread


def test_archives_round_trip(spark, scratch_dir):
    long = "é<p>x" * 40_000
    bodies = ["WARC/1.1\r\nx", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n", long, long, "end\r\n\r\n", "", "y" * 1000, "y" * 1000, "z" * 999, "z" * 999]
    pages = spark.createDataFrame([(i, "http://h/\r\n", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages.repartition(2), path)
    got = {r.page_id: r for r in warc.read_records(spark, path).collect()}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].intact) == (len(raw), hashlib.sha1(raw).hexdigest(), True)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 4, 7: 8}


def test_pages_that_share_an_id_keep_their_own_payloads(spark, scratch_dir):
    bodies = ["a" * 200_000, "b" * 200_000, "b" * 200_000, "c" * 1000, "c" * 1000, "d"]
    rows = [(1, None, b) for b in bodies] + [(2, None, "c" * 1000)]
    path = os.path.join(scratch_dir, "shared-ids")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = sorted((r.page_id, r.payload_digest, r.record_type, r.intact) for r in warc.read_records(spark, path).collect())
    assert got == sorted((i, hashlib.sha1(b.encode()).hexdigest(), "revisit" if i == 1 and b[0] == "c" else "response", True) for i, _, b in rows)


def test_large_page_is_written_in_linear_time(spark, scratch_dir):
    path, body = os.path.join(scratch_dir, "large-page"), "é<p>text " * (4 << 20)
    pages = spark.range(1).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.lit("é<p>text "), F.lit(4 << 20)).alias("html"))
    start = time.monotonic()
    warc.write_archives(pages, path)
    assert time.monotonic() - start < 60
    row = warc.read_records(spark, path).first()
    assert (row.payload_digest, row.intact) == (hashlib.sha1(body.encode()).hexdigest(), True)


def test_top_k_equals_brute_force(spark):
    x = np.random.default_rng(3).integers(-9, 9, (300, 8)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_k.search(df.where("id % 50 = 0"), df, 5).collect()}
    want = {(q, k + 1): (i, x[q] @ x[i]) for q in range(0, 300, 50) for k, i in enumerate(sorted(set(range(300)) - {q}, key=lambda i: (-(x[q] @ x[i]), i))[:5])}
    assert got == want


def test_top_k_needs_few_tasks_however_many_blocks_there_are(spark, monkeypatch):
    """Several groups of queries and many blocks of vectors; small blocks stand for large tables."""
    monkeypatch.setattr(top_k, "BLOCK", 20)
    monkeypatch.setattr(top_k, "HELD_QUERIES", 150)
    monkeypatch.setattr(top_k, "SHARES", 1)
    x = np.random.default_rng(5).integers(-30, 30, (4000, 6)).astype(float) / 4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = top_k.search(df.where("id % 10 = 0"), df, 5)
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in found.collect()}
    for q in range(0, 4000, 10):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in np.lexsort((np.arange(4000), -scores))[:5]]
    dealt = re.findall(r"Repartition\w* (?:\[.*\], )?(\d+)", found._jdf.queryExecution().analyzed().toString())
    assert [int(n) for n in dealt] == [3 * spark.sparkContext.defaultParallelism]


def test_url_verdicts(spark):
    rules = [("net/", "block"), ("good.net/en/", "allow")]
    urls = [None, "no host", "http://A.b.net", "http://A.b.net/x?y", "https://x.good.net/en/1#t", "http://friend.org/", "http://plain.org/"]
    html = ['<a href="http://bad.net/">']
    pages = spark.createDataFrame([(i, u, html[0] if u and "friend" in u else None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_urls(pages, rules).collect()}
    assert got[0] == got[1] == ("", "", None, "allow") and got[2][:3] == ("a.b.net", "", None)
    assert got[3] == ("a.b.net", "/x", "net/", "block") and got[4][2:] == ("good.net/en/", "allow") and got[6][3] == "allow"
    assert got[5][3] == "block"


def test_hosts_that_link_to_blocked_ones_are_blocked_however_many_they_are(spark):
    links = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    rows = [(i, f"http://f{i}.org/", links("bad.net")) for i in range(40)]
    rows += [(50, "http://mixed.org/", links("bad.net", "good.com", "fine.org")), (51, "http://good.com/", links("fine.org")), (52, "http://fine.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in host_trust.judge_urls(pages, [("net/", "block"), ("good.com/", "allow")]).collect()}
    assert {i: r.verdict for i, r in got.items()} == {i: "block" if i < 40 else "allow" for i in got} and len(got) == 43
    assert got[52].trust > 0.4 and got[52].distrust == 0


def test_classifiers_on_held_out_documents(spark, sf_small, odd):
    docs, labels = (spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in ("documents", "labels"))
    tagger = language.train(docs)
    held = docs.where(language.held_out()).withColumn("l", language.identify("text", tagger)["language"])
    assert held.agg(F.avg((F.col("l") == F.col("lang")).cast("int"))).first()[0] > 0.95
    assert [r.l[0] for r in odd.orderBy("doc_id").where("doc_id in (0, 1, 4)").select(language.identify("text", tagger).alias("l")).collect()] == ["und"] * 3
    field = toxicity.train(docs, labels)
    held = docs.where(language.held_out()).join(labels, "doc_id").withColumn("t", toxicity.judge("text", field)["score"] >= 0.5)
    hits, called, toxic = held.agg(F.count_if(F.col("t") & (F.col("toxic") == 1)), F.count_if("t"), F.count_if(F.col("toxic") == 1)).first()
    assert hits >= 0.6 * toxic > 0 and hits >= 0.8 * called
    assert odd.select(toxicity.judge("text", field)["score"].alias("s")).where("s >= 0.5").count() == 0


def test_tag_probabilities_equal_those_over_all_tag_sequences():
    draw = np.random.default_rng(7)
    field = toxicity.ToxicField()
    field.transitions = draw.normal(size=(2, 2))
    sizes, own = np.array([1, 0, 5, 8]), draw.normal(size=14) * 2
    toxic, moves = np.zeros(14), np.zeros((2, 2))
    for start, size in ((0, 1), (1, 5), (6, 8)):
        paths = list(itertools.product((0, 1), repeat=size))
        steps = [np.array([[sum((a, b) == move for move in zip(p, p[1:])) for b in (0, 1)] for a in (0, 1)]) for p in paths]
        odds = np.array([np.exp(own[start:start + size] @ p + (field.transitions * n).sum()) for p, n in zip(paths, steps)])
        odds /= odds.sum()
        toxic[start:start + size] = odds @ np.array(paths)
        moves += sum(o * n for o, n in zip(odds, steps))
    found, expected = field.marginals(own, sizes)
    assert np.allclose(found, toxic) and np.allclose(expected, moves)


def test_toxic_spans_stand_in_the_text_as_it_is():
    """All words are made up."""
    draw = random.Random(9)
    filler = lambda: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(8))
    texts = [(f"{filler()} grubblo {filler()}" if toxic else filler(), toxic) for toxic in (0, 1) for _ in range(200)]
    scores, spans = toxicity.ToxicField().fit(texts).read(["İİİİ abcd GRUBBLO abcd"])
    assert scores[0] >= 0.5 and [x[:2] for x in spans[0]] == [(10, 17)]
    assert toxicity.ToxicField().fit([]).read(["some words", ""])[0].tolist() == [0, 0]


def test_toxic_words_of_every_script_are_learnt():
    """More toxic texts than the field is fitted on, those in Cyrillic and Han script last by alphabet; all words are made up."""
    draw = random.Random(4)
    scripts = {"grubblo": ("abcdefgh", 1100), "жырбло": ("абвгдежз", 300), "骂坏话": ("的一是不了人我在", 300)}
    text = lambda letters, *more: " ".join(sorted(["".join(draw.choices(letters, k=3)) for _ in range(12)] + list(more), key=lambda _: draw.random()))
    texts = sorted((text(letters, *[word] * toxic), toxic) for word, (letters, n) in scripts.items() for toxic in (0, 1, 0) for _ in range(n))
    field = toxicity.ToxicField().fit(texts)
    for word, (letters, _) in scripts.items():
        scores, _ = field.read([text(letters, word) for _ in range(50)] + [text(letters) for _ in range(50)])
        assert np.mean(scores[:50] >= 0.5) > 0.9 and np.mean(scores[50:] < 0.5) > 0.9


def test_unlabelled_corpus_keeps_every_text_with_a_letter(spark, odd, sf_small):
    docs = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, sf_small)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for t in [*ODD_TEXTS, "a b"] if t and any(map(str.isalpha, t)))


def test_documents_that_share_an_id_are_told_apart(spark, scratch_dir):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (3, text("b")), (3, text("c")), (None, text("a")), (None, text("d")), (None, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda df: sorted((r.doc_id or 0, r.text[0]) for r in df.collect())
    assert order(corpus_pipeline.remove_near_duplicates(spark, docs, "")) == [(0, "d"), (1, "a"), (2, "b"), (3, "c")]
    spark.createDataFrame([(1, text("b")), (2, text("d"))], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    assert order(corpus_pipeline.remove_contaminated(spark, docs, scratch_dir)) == [(0, "a"), (1, "a"), (1, "a"), (3, "c")]


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert line_chunks.remove_repeats(none).count() == 0
    assert contamination.contaminated_documents(none, none.selectExpr("doc_id as item_id", "text")).count() == 0
    assert language.train(none.selectExpr("*", "'x' as lang")) is None
