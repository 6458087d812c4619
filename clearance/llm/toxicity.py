"""Toxicity scores from weak supervision.

Many voters look at each text: groups of terms that go with toxicity, a public list of insults, and patterns of
address and emphasis. None of them is trusted as such. A generative model explains how often every combination of
votes occurs over all learning documents: it estimates each voter's firing rates in toxic and clean text, and the
correlations that remain given the class, by which it discounts voters that say the same thing. Its posterior
probabilities then serve as labels for a linear classifier on the terms, and this classifier scores the documents.

Terms are whole words and word beginnings, so inflected forms count together. A term can be *present* in a text or
*dense*, when several different words share it and make up a notable part of the text: some beginnings are innocent
now and then, but not again and again. Terms are found in a bounded sample of labelled documents: of all that are
clearly more frequent in toxic ones, a greedy cover takes the fewest that reach every toxic document several times.
Words that merely recur in copies of one document are thus left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.llm.common import held_out, small_batches, small_transfers, texts_of, tree_sum
from clearance.llm.word_pieces import Memory

TERM_BITS = 20
PREFIXES = (4, 5, 6, 7)
TERM_GROUPS = 9
#: Everyday English insults.
INSULTS = frozenset("idiot idiots stupid moron morons loser losers scum trash pathetic worthless disgusting dumb".split())
#: Someone addressed and an insult's place close by; and strong emphasis.
ADDRESS = re.compile(r"\byou(?:'re| are| all)? (?:an? |so |such |f\w+ )", re.I)
EMPHASIS = re.compile(r"!{2,}|\b[A-Z]{4,}\b")
VOTERS = TERM_GROUPS + 3

#: A term is dense when at least DENSE_WORDS different words share it, and DENSE_SHARE of the text's words.
DENSE_WORDS, DENSE_SHARE, DENSE_MARGIN = 2, 0.005, 40
EDGES = "".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()) + "«»“”„‘’…–—¡¿"


def word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a word's terms: the word itself and its beginnings."""
    word = word.strip(EDGES)
    if not word:
        return ()
    parts = [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return tuple(xxhash.xxh32_intdigest(p.encode("utf-8", "surrogatepass")) >> 32 - TERM_BITS for p in parts)


def _words(text: str) -> set[str]:
    return set(text.lower().split())


@dataclass
class ToxicityModel:
    """Terms with the voter group and weight of each, and the classifier's constant.

    A term is the bucket of a word or beginning when it is to be present, and that plus 2 ** TERM_BITS when dense.
    ``heads`` has the first letters, behind any marks, of all words that hold a term; other words need no look. None: look
    at all.
    """

    terms: dict[int, int]
    groups: np.ndarray
    weights: np.ndarray
    constant: float
    heads: frozenset[str] | None = None

    def __post_init__(self):
        self.buckets = {t & (1 << TERM_BITS) - 1 for t in self.terms}

    def find(self, word: str) -> tuple[int, ...]:
        """Buckets of one word that matter to the model."""
        return tuple(t for t in word_terms(word) if t in self.buckets)

    def present(self, memory: Memory, words: set[str]) -> list[int]:
        """Positions of the terms that a text with these words has."""
        looked = words if self.heads is None else [w for w in words if w.strip(EDGES)[: PREFIXES[0]] in self.heads]
        counts = Counter(chain.from_iterable(filter(None, memory.of(looked))))
        least = max(DENSE_WORDS, DENSE_SHARE * (len(words) + DENSE_MARGIN))
        found = [*counts, *(t + (1 << TERM_BITS) for t, n in counts.items() if n >= least)]
        return sorted(self.terms[t] for t in found if t in self.terms)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Texts of at most ``rows`` labelled learning documents, chosen by a hash of the id: ``text, toxic``."""
    known = labels.where(~held_out(F.col(id_col)) & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("label_id")).agg(F.max(label_col).alias("toxic"))
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # the sample has a fixed number of rows of two numbers
    return texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("text", F.col("toxic").cast("int"))


def candidate_terms(sample: DataFrame) -> np.ndarray:
    """Buckets of terms that are clearly more frequent in toxic than in clean documents of the sample."""
    buckets = 2 << TERM_BITS  # present and dense; one more cell counts the documents

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, terms = np.zeros((2, buckets + 1), np.int32), Memory(lambda words: map(word_terms, words))
        for batch in small_batches(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = _words(text)
                found = np.fromiter(chain.from_iterable(terms.of(words)), np.int64)
                found, times = np.unique(found, return_counts=True)
                dense = found[times >= max(DENSE_WORDS, DENSE_SHARE * (len(words) + DENSE_MARGIN))]
                total[toxic, found] += 1
                total[toxic, dense + (1 << TERM_BITS)] += 1
                total[toxic, buckets] += 1
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    clean, toxic = tree_sum(sample.mapInArrow(count, "counts binary"), 2 * (buckets + 1), np.int32).reshape(2, -1)
    some_toxic, some_clean = toxic + 0.5, clean + 0.5
    lift = np.log(some_toxic / (toxic[-1] + 1)) - np.log(some_clean / (clean[-1] + 1))
    certain = lift - 1.64 * np.sqrt(1 / some_toxic + 1 / some_clean)
    return np.flatnonzero((certain[:-1] > 1.5) & (toxic[:-1] >= 4))


def cover(documents: list[np.ndarray], n_terms: int, times: int = 4, least: int = 3) -> list[int]:
    """Terms chosen greedily until every document holds ``times`` of them or no term adds ``least`` documents."""
    if not documents:
        return []
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    term = np.concatenate(documents).astype(np.int64)
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(n_terms + 1))
    open_docs, needs = np.bincount(term, minlength=n_terms), np.full(len(documents), times)
    chosen: list[int] = []
    while open_docs.size and open_docs.max() >= least:
        best = int(open_docs.argmax())
        chosen.append(best)
        holders = doc[order[starts[best] : starts[best + 1]]]
        needs[holders] -= 1
        open_docs[best] = -1
        for done in holders[needs[holders] == 0]:
            open_docs[documents[done]] -= 1
    return chosen


def vote_posteriors(counts: np.ndarray, start: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability of toxicity for every combination of votes.

    ``counts[v]`` is the number of documents whose voters fired as the bits of ``v``; ``start`` has each voter's
    firing rate in clean and toxic text to start from. Expectation-maximisation alternates between the posteriors and
    the voters' rates. Voters that remain correlated given the class share their weight.
    """
    n = len(start)
    votes = (np.arange(len(counts))[:, None] >> np.arange(n) & 1).astype(float)
    rates, trust = np.clip(start, 1e-4, 1 - 1e-4), np.ones(n)
    total = max(counts.sum(), 1)
    posterior = np.zeros(len(counts))
    for _ in range(rounds):
        fired, silent = np.log(rates[:, 1] / rates[:, 0]), np.log((1 - rates[:, 1]) / (1 - rates[:, 0]))
        odds = np.log(prior / (1 - prior)) + votes @ (trust * fired) + (1 - votes) @ (trust * silent)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        shared = np.zeros((n, n))
        for k, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            mass = weight.sum() + 1e-9
            rates[:, k] = np.clip((weight @ votes + 0.1 * rates[:, k]) / (mass + 0.1), 1e-5, 1 - 1e-5)
            apart = votes - rates[:, k]
            spread = np.sqrt(rates[:, k] * (1 - rates[:, k]))
            shared += mass / total * np.clip((apart * weight[:, None]).T @ apart / mass / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(shared, 0)
        trust = 1 / (1 + shared.sum(1))
        prior = float(np.clip(counts @ posterior / total, 1e-4, 0.5))
    return posterior


def fit_classifier(rows: list[np.ndarray], labels: np.ndarray, size: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of terms with labels between 0 and 1; returns weights and constant."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
    weights, constant, total = np.zeros(size), 0.0, max(len(rows), 1)
    scale, constant_scale = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        score = constant + np.bincount(row, weights[term], len(rows))
        error = 1 / (1 + np.exp(-score)) - labels
        slope = np.bincount(term, error[row], size) / total + 1e-5 * weights
        scale += slope**2
        constant_scale += (error.sum() / total) ** 2
        weights -= 0.3 * slope / np.sqrt(scale)
        constant -= 0.3 * error.sum() / total / np.sqrt(constant_scale)
    return weights, float(constant)


def _fired(model: ToxicityModel, memory: Memory, text: str) -> tuple[list[int], int]:
    """Terms in a text and its voters' votes as bits."""
    words = _words(text)
    terms = model.present(memory, words)
    votes = 0
    for i in terms:
        votes |= 1 << int(model.groups[i])
    others = (not INSULTS.isdisjoint(words), ADDRESS.search(text), EMPHASIS.search(text))
    return terms, votes | sum(1 << TERM_GROUPS + k for k, fires in enumerate(others) if fires)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 40_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the model on documents that are not held out.

    ``sample_rows`` bounds the labelled documents from which terms are found and on which the classifier is fitted;
    the voters' rates and correlations come from all learning documents, labelled or not. Without any toxic label the
    model has no terms and scores every text near 0.
    """
    small_transfers(docs.sparkSession)
    sample = labelled_sample(docs, labels, sample_rows, id_col, text_col, label_col)
    candidates = candidate_terms(sample)
    place = {int(t): i for i, t in enumerate(candidates)}
    everything = ToxicityModel(place, np.zeros(len(place), np.int64), np.zeros(len(place)), 0.0)

    def terms_of(model: ToxicityModel):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            memory = Memory(lambda words: map(model.find, words))
            for batch in small_batches(batches):
                found = [_fired(model, memory, text) for text in batch.column(0).to_pylist()]
                columns = [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["terms", "votes", "toxic"])

        return find

    kinds = "terms array<int>, votes long, toxic int"
    def terms_and_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(lambda words: map(everything.find, words))
        for batch in small_batches(batches):
            terms, heads = [], []
            for words in map(_words, batch.column(0).to_pylist()):
                terms.append(everything.present(memory, words))
                heads.append(list({w.strip(EDGES)[: PREFIXES[0]] for w in words if memory[w]}))
            columns = [pa.array(terms, pa.list_(pa.int32())), pa.array(heads, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["terms", "heads"])

    toxic_rows = sample.where("toxic = 1").mapInArrow(terms_and_heads, "terms array<int>, heads array<string>").toArrow()
    held = [np.array(x, np.int64) for x in toxic_rows.column("terms").to_pylist()]
    heads = {h for hs in toxic_rows.column("heads").to_pylist() for h in hs}
    chosen = cover(held, len(candidates))
    terms = {int(candidates[c]): i for i, c in enumerate(chosen)}
    model = ToxicityModel(terms, np.arange(len(terms)) % TERM_GROUPS, np.zeros(len(terms)), -5.0, frozenset(heads))
    if not terms:
        return model

    fitted = sample.mapInArrow(terms_of(model), kinds).toArrow()
    rows = [np.array(x, np.int64) for x in fitted.column("terms").to_pylist()]
    votes, toxic = fitted.column("votes").to_numpy(), fitted.column("toxic").to_numpy() > 0
    fires = votes[:, None] >> np.arange(VOTERS) & 1
    start = np.stack([(fires[toxic == k].sum(0) + 0.5) / ((toxic == k).sum() + 1) for k in (False, True)], 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, memory = np.zeros(1 << VOTERS, np.int64), Memory(lambda words: map(model.find, words))
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                total[_fired(model, memory, text or "")[1]] += 1
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    learning = docs.where(~held_out(F.col(id_col))).select(text_col)
    counts = tree_sum(learning.mapInArrow(count, "counts binary"), 1 << VOTERS)
    posterior = vote_posteriors(counts, start, float(np.clip(toxic.mean(), 0.001, 0.5)))
    model.weights, model.constant = fit_classifier(rows, posterior[votes], len(terms))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of toxicity of every whole text: ``id, score``. A null text scores like an empty one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(lambda words: map(model.find, words))
        for batch in small_batches(batches):
            found = (model.present(memory, _words(text or "")) for text in batch.column("text").to_pylist())
            logits = np.array([model.constant + model.weights[f].sum() if f else model.constant for f in found])
            scores = pa.array(1 / (1 + np.exp(-np.clip(logits, -50, 50))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores], ["id", "score"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])
    return texts_of(docs, id_col, text_col).mapInArrow(score, schema)
