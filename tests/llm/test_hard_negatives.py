import math
import random

import numpy as np
import pytest

from clearance.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<float>, label int, id string, lane string, rank string"


@pytest.mark.parametrize("peak", [1, 100, 5_000, 2**31 - 1])
def test_packed_products_are_exact(peak):
    rng = np.random.default_rng(3)
    length = 7 if peak < 2**31 - 1 else 1
    a, x = rng.integers(-peak, peak + 1, (5, length)), rng.integers(-peak, peak + 1, (11, length))
    a[0], x[0], x[1] = peak, -peak, peak
    assert (packed_scores(a, x, peak) == a @ x.T).all()


def _expected(rows, anchors):
    rows = {i: (v, label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, (v, label) in rows.items()}
    out = set()
    for a in anchors & set(rows):
        vector, label = rows[a]
        ranked = sorted((-sum(p * q for p, q in zip(vector, v)), i) for i, (v, _) in rows.items() if i != a)
        for low, p in [x for x in ranked if rows[x[1]][1] == label][:5]:
            fits = [(s, i) for s, i in ranked if rows[i][1] != label and 50 * -low <= 100 * -s <= 95 * -low]
            out |= {(a, p, k + 1, i, -low, -s) for k, (s, i) in enumerate(fits[:3])}
    return out


def _check(spark, rows, anchors):
    df = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(5)
    got = mine_hard_negatives(df, df.where(df.vec_id.isin(list(anchors)))).collect()
    want = _expected(rows, anchors)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return want


def test_negatives_equal_brute_force_with_ties_and_one_frequent_label(spark):
    rng = random.Random(5)
    rows = [(i, [round(rng.uniform(-0.3, 1), 1) for _ in range(4)], 0 if i % 3 else rng.randrange(4)) for i in range(400)]
    assert _check(spark, rows, set(range(0, 400, 20)))


def test_negatives_of_odd_rows(spark):
    rows = [(1, [1.0, 0.5], 1), (2, [1.0, 0.5], 1), (3, [1.0, 0.1], 2), (4, None, 1), (5, [None, 1.0], 1), (6, [float("nan"), 1.0], 2),
            (7, [float("inf"), 1.0], 2), (8, [0.7, 0.5], None), (None, [0.7, 0.5], 2), (9, [0.8], 2), (10, [], 2), (11, [-1.0, -1.0], 3)]
    assert _check(spark, rows, {1, 4, 8, 10, 11})
    # a repeated row counts once
    df = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)
    twice = df.unionByName(df)
    assert mine_hard_negatives(twice, twice).count() == mine_hard_negatives(df, df).count()


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, none).collect() == []
