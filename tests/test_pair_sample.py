"""Sampled candidate pairs: all of them where few exist, else each as likely as any other."""

import random
from geoweave.operators.pair_sample import sample_candidate_pairs

ROWS = "id long, keys array<string>"


def test_pairs_are_drawn_alike_however_many_keys_they_share(spark):
    draw = random.Random(3)
    # Half of all rows are in one block; many pairs share two or three keys.
    keys = lambda: sorted({"hot"} if draw.random() < 0.5 else set()) + sorted({f"k{draw.randrange(12)}" for _ in range(3)})
    left, right = ([(i, keys()) for i in range(600)] + [(900, []), (901, None)] for _ in "lr")
    shared = {(a, b): n for a, x in left for b, y in right if (n := len(set(x or []) & set(y or [])))}
    tables = [spark.createDataFrame(side, ROWS) for side in (left, right)]
    sample = [tuple(r) for r in sample_candidate_pairs(*tables, 6000, seed=5).collect()]
    assert len(sample) == len(set(sample)) == 6000 and set(sample) <= set(shared)
    assert sorted(sample) == sorted(tuple(r) for r in sample_candidate_pairs(*[t.repartition(3) for t in tables], 6000, seed=5).collect())
    for group in (lambda p: shared[p] == 1, lambda p: shared[p] == 2, lambda p: shared[p] > 2, lambda p: p[0] < 150, lambda p: p[1] % 7 == 0):
        want = sum(map(group, shared)) / len(shared)
        assert abs(sum(map(group, sample)) / 6000 - want) < 5 * (want * (1 - want) / 6000) ** 0.5


def test_few_or_no_pairs_are_all_returned(spark):
    left = spark.createDataFrame([(1, ["a", "b"]), (2, ["b"]), (3, [])], ROWS)
    right = spark.createDataFrame([(7, ["a", "b"]), (8, ["c"])], ROWS)
    assert sorted(map(tuple, sample_candidate_pairs(left, right, 100).collect())) == [(1, 7), (2, 7)]
    assert sample_candidate_pairs(left, right.limit(0), 100).count() == 0
