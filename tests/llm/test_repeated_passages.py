import random

import numpy as np
import pytest

from clearance.llm import repeated_passages
from clearance.llm.repeated_passages import WINDOW, drop_repeated_passages, earliest_holders, sorted_suffixes


def _expected(rows):
    """The remaining bytes of every row, by comparing all 50-byte strings."""
    first = {}
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for k in range(len(text) - WINDOW + 1):
            string = text[k : k + WINDOW]
            first[string] = min(i, first.get(string, i))
    out = []
    for (given, _), (i, text) in zip(rows, texts):
        removed = np.zeros(len(text) + 1, int)
        for k in range(len(text) - WINDOW + 1):
            if first[text[k : k + WINDOW]] < i:
                removed[k : k + WINDOW] = 1
        kept = bytes(b for b, gone in zip(text, removed) if not gone)
        out.append((given, len(text), int(removed.sum()), int((np.diff(removed, prepend=0) == 1).sum()), kept))
    return out


def _check(make_docs, rows, parts=5, **settings):
    docs = make_docs([(i, text, None, None) for i, text in rows]).repartition(parts)
    got = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, **settings).collect()]
    want = _expected(rows)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    return sum(r[2] for r in want)


def _corpus(seed, n=150):
    """Made-up texts over few letters that share passages with each other."""
    rng = random.Random(seed)

    def words(k):
        return " ".join("".join(rng.choices("abcdé", k=rng.randrange(1, 9))) for _ in range(k))

    shared = [words(rng.randrange(5, 60)) for _ in range(12)]
    phrase = "a phrase of forty-odd bytes in all documents"
    texts = []
    for _ in range(n):
        parts = [words(rng.randrange(1, 30)), rng.choice(shared), phrase, words(4), rng.choice(shared)[rng.randrange(20) :]]
        texts.append(" ".join(rng.sample(parts, rng.randrange(1, 6))))
    ids = rng.sample(range(10 * n), n)
    return list(zip(ids, texts))


@pytest.mark.parametrize("crowded", [200_000, 20])
def test_removed_bytes_equal_brute_force(make_docs, crowded):
    assert _check(make_docs, _corpus(1), crowded=crowded) > 1000


def test_copies_in_a_third_of_the_rows(make_docs):
    text = "one and the same text, long enough to hold a string of fifty bytes, twice over"
    rows = [(i, text + (f" {i}" if i % 2 else "")) if i % 3 else (i, t) for i, (_, t) in enumerate(_corpus(2))]
    assert _check(make_docs, rows, 11) > 1000


def test_odd_texts(make_docs, odd_docs):
    text = "made-up text of more than fifty bytes in a row without an id"
    rows = [(r.doc_id, r.text if len(r.text or "") < 1000 else r.text[:70_000]) for r in odd_docs.collect()]
    rows += [(None, text), (None, text), (20, text[:49]), (21, "a" * 500), (22, "b" + "a" * 80), (23, text[3:]), (24, "é" * 25), (25, "xé" + "é" * 30)]
    assert _check(make_docs, rows) > 0


def test_repeated_rows(make_docs):
    texts = dict(_corpus(3, 40))
    rows = list(texts.items()) + [(i + 1000, f"{i} {t} {i} {t}") for i, t in texts.items()] * 2
    assert _check(make_docs, rows, 1) > 1000


def test_no_documents(make_docs):
    assert drop_repeated_passages(make_docs([])).collect() == []


def test_more_text_meets_in_more_tasks(make_docs, monkeypatch):
    """What one task holds stays the same however many texts there are."""
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 1000)
    rows = _corpus(5)
    texts = make_docs([(i, text, None, None) for i, text in rows]).selectExpr("doc_id as key", "text")
    n_bytes = sum(len((text or "").encode()) for _, text in rows)
    assert repeated_passages._shared_stretches(texts).rdd.getNumPartitions() == -(-n_bytes // 1000)
    assert _check(make_docs, rows) > 0


def test_suffix_order_and_shared_prefixes(tmp_path):
    rng = random.Random(4)
    passages = ["".join(rng.choices("ab", k=rng.randrange(1, 30))).encode() for _ in range(40)]
    symbols, shared = sorted_suffixes(passages, str(tmp_path))
    # the ends of the passages differ and sort before all letters, in the order of the passages
    suffixes = sorted(([*p[k:], -len(passages) + i], p[k - 1] if k else 255) for i, p in enumerate(passages) for k in range(len(p) + 1))
    assert symbols.tolist() == [before for _, before in suffixes]
    common = [next(k for k, (x, y) in enumerate(zip(a, b)) if x != y) for (a, _), (b, _) in zip(suffixes, suffixes[1:])]
    assert shared.tolist() == [0, *common]


def test_earliest_holders():
    text = bytes(range(65, 125))
    found = earliest_holders([text, text[5:], b"x" + text[:55]], np.array([7, 5, 9]))
    assert found[0].tolist()[:11] == [7] * 5 + [5] * 6
    assert found[2].tolist()[:7] == [9] + [7] * 5 + [5]
