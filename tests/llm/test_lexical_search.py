import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clearance.llm.common import tree_sum
from clearance.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def _expected(docs, items, k):
    found = [(i, Counter(_terms(text))) for i, text in docs]
    count = sum(bool(c) for _, c in found)
    words = sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(_terms(text))
    out = []
    for item, wanted in asked.items():
        scored = []
        for doc, c in found:
            m = 50 + 50 * c.total() * count // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in wanted & set(c)
            )
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def _check(make_docs, spark, docs, items, k=50):
    table = make_docs([(i, text, None, None) for i, text in docs]).repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r) for r in ranked_search(table, asked, k).collect())
    assert got == _expected(docs, items, k)
    return got


def test_ranking_equals_brute_force_with_a_frequent_word_and_ties(make_docs, spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["The", "É12", "naïve"]
    docs = [(i, "the " * (i % 3) + "; ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(7)]
    assert len(_check(make_docs, spark, docs, items, 9)) == 63


def test_ranking_of_odd_rows(make_docs, spark, odd_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    items = [(1, "THE cat_sat 日本語"), (1, "dog"), (2, None), (3, "..."), (None, "cat"), (4, "word1 x y é")]
    assert _check(make_docs, spark, docs, items)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_rank(make_docs, spark, docs, items):
    assert _check(make_docs, spark, docs, items) == []


def test_one_array_is_left_of_many_partitions(spark):
    rows = spark.range(0, 700, 1, 300).selectExpr("unhex(lpad(hex(id), 16, '0'))")
    assert tree_sum(rows, 1, np.dtype(">i8"))[0] == sum(range(700))
