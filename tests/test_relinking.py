"""Weights learned without labels, relinking in rounds, and link quality."""

from __future__ import annotations

import itertools
import math
import os
import random

from pyspark.sql import functions as F
from geoweave.operators.agreement import learn_weights
from geoweave.plans import quality, relinking

FIELDS = ("direction", "name", "type", "unit")


def expected_weights(pairs: list[tuple]) -> tuple[dict, dict, float]:
    """Expectation-maximisation over single pairs; each part agrees (1), differs (0) or is unknown (None)."""
    m, u, share = dict.fromkeys(FIELDS, 0.9), dict.fromkeys(FIELDS, 0.1), 0.1
    while True:
        p = []
        for pair in pairs:
            a, b = share, 1 - share
            for f, x in zip(FIELDS, pair):
                if x is not None:
                    a, b = a * (m[f] if x else 1 - m[f]), b * (u[f] if x else 1 - u[f])
            p.append(a / (a + b))
        rate = lambda i, w: (sum(x for x, pair in zip(w, pairs) if pair[i]) + 1) / (sum(x for x, pair in zip(w, pairs) if pair[i] is not None) + 2)
        new = {f: rate(i, p) for i, f in enumerate(FIELDS)}, {f: rate(i, [1 - x for x in p]) for i, f in enumerate(FIELDS)}, (sum(p) + 1) / (len(p) + 2)
        moved = max(abs(new[2] - share), *(abs(new[0][f] - m[f]) for f in FIELDS), *(abs(new[1][f] - u[f]) for f in FIELDS))
        m, u, share = new
        if moved <= 1e-9:
            return m, u, share


def test_field_weights_equal_those_of_single_pairs(spark):
    draw = random.Random(2)
    side = lambda: (draw.choice("12"), draw.choice(["60401", "60402"]), *(draw.choice([a, a, b, None, " "]) for a, b in (("n", "s"), ("elm", "oak"), ("st", "ave"), ("1", "2"))))
    licenses, points = [side() for _ in range(80)], [side() for _ in range(60)]
    licenses += licenses[:20]
    a = spark.createDataFrame([(n, z + "-1234", *x) for n, z, *x in licenses], "street_number string, zip_code string, street_dir string, street_name string, street_type string, unit string")
    b = spark.createDataFrame([(int(n), z, *(v and v.upper() + " " for v in x)) for n, z, *x in points], "addrno long, zip5 string, stnameprd string, stname string, stnamepot string, subaddcom string")
    clean = lambda v: (v or "").strip()
    pairs = [tuple(int(clean(v) == clean(w)) if clean(v) and clean(w) else None for v, w in zip(x[2:], y[2:])) for x, y in itertools.product(licenses, points) if x[:2] == y[:2]]
    m, u, share = expected_weights(pairs)
    for r in quality.field_weights(a, b).collect():
        assert math.isclose(r.m, m[r.field], abs_tol=1e-6) and math.isclose(r.u, u[r.field], abs_tol=1e-6) and math.isclose(r.match_share, share, abs_tol=1e-6)
    none = quality.field_weights(a.limit(0), b).collect()
    assert [r.field for r in none] == list(FIELDS) and {r.m for r in none} == {0.5}


def test_link_quality_counts(spark):
    checked = spark.createDataFrame([(1, "a", 10), (2, "a", 10), (3, "a", 30), (4, "b", None), (5, "b", 99)], "check_id long, source_name string, true_address_id long")
    gazetteer = spark.createDataFrame([(100, 10, "1 elm st"), (101, 11, "1 elm st"), (102, 30, "2 oak st"), (103, None, "3 ash st")], "id long, address_id long, complete_address string")
    winners = spark.createDataFrame([(1, 100), (2, 101), (3, 100), (4, 102)], "check_id long, gazetteer_id long")
    got = {r.source_name: tuple(r)[1:] for r in quality.link_quality(checked, winners, gazetteer).collect()}
    assert got == {"a": (3, 3, 3, 2, 2 / 3, 2 / 3), "b": (2, 1, 1, 0, 0.0, 0.0), None: (5, 4, 4, 2, 0.5, 0.5)}


def test_two_equal_candidates_leave_a_record_unlinked(spark):
    """A record at one of two streets that are as alike stays open; copies of one address count once."""
    levels = "struct<number: string, direction: string, street: string, type: string, unit: string, place: string>"
    best, off = ("equal",) * 6, ("equal", "equal", "one letter off", "equal", "equal", "equal")
    rows = [("one", 1, 10, "a", best), ("one", 2, 11, "a", best), ("two", 3, 12, "b", off), ("two", 4, 13, "c", off)]
    pairs = spark.createDataFrame(rows, f"query string, gazetteer_id long, address_id long, text string, levels {levels}")
    from geoweave.operators.agreement import LEVELS, AgreementWeights
    shares = lambda best: {part: {name: best if i == 0 else (1 - best) / (len(names) - 1) for i, name in enumerate(names)} for part, names in LEVELS.items()}
    got = relinking.pick_places(pairs, AgreementWeights(shares(0.9), shares(0.1), 0.1), 0.8).collect()
    assert [(r._query, r.gazetteer_id, r.winner_address_id) for r in got] == [("one", 1, 10)]


def test_candidates_that_agree_alike_are_counted_not_listed(spark):
    """One address with 60 candidates at other streets keeps a row for each way to agree, and counts every gazetteer row."""
    streets = [f"b{a}{b}" for a in "aeiou" for b in "cdfgklmnprst"]
    gazetteer = spark.createDataFrame([(i, 1000 + i, f"100 n {s} st") for i, s in enumerate([*streets, *streets[:20]])], "id long, address_id long, complete_address string")
    records = spark.createDataFrame([("100 n bexley st", None)], "complete_address string, address_id long")
    pairs = relinking.compare_unlinked(records, gazetteer, ("num_st1",))
    assert pairs.count() == 60 and pairs.agg(F.sum("points")).first()[0] == 80
    alike = relinking.count_alike(pairs).collect()
    assert len(alike) <= 3 and sum(r.places for r in alike) == 60 and sum(r.pairs for r in alike) == 80
    assert min(r.gazetteer_id for r in alike) == 0
