"""Language identification as inference of a mixture of languages.

Every language has a model of letter trigrams, counted over all documents to learn from. A document is taken as a
mixture: each of its words is drawn from one language, with the likelihood that the word's trigrams have there.
Expectation-maximisation estimates the shares of the languages, and languages are taken out again, smallest share
first, as long as the loss in log-likelihood stays below a penalty per language. A further component gives every
trigram the same likelihood; it takes up text that is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.llm.common import held_out, small_batches, small_transfers, texts_of, tree_sum

TRIGRAM_BITS = 16
BLOCK_CHARS = 500_000
EM_ROUNDS = 8
#: Log-likelihood that one more language must gain, per unit of log(words).
PENALTY = 3.0
UNDETERMINED = "und"

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every letter of the joined texts: its trigram's bucket, whether it begins a word, and its text's number."""
    joined = "\n" + "\n\n".join(texts) + "\n"
    lower = joined.lower()
    ends = np.cumsum([len(t) + 2 for t in texts])
    if len(lower) != len(joined):  # a few letters grow when lower-cased
        ends = np.cumsum([len(t.lower()) + 2 for t in texts])
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter(codes)
    codes = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    mixed = codes[at - 1] * _MULTIPLIERS[0] + codes[at] * _MULTIPLIERS[1] + codes[at + 1] * _MULTIPLIERS[2]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[0]
    return (mixed >> np.uint64(64 - TRIGRAM_BITS)).astype(np.int64), ~letter[at - 1], np.searchsorted(ends, at, "right")


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about BLOCK_CHARS characters, each with the position of its first text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_CHARS:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


@dataclass
class LanguageModel:
    """Languages in alphabetical order and the log-likelihood of every trigram bucket (rows) in each of them.

    The last column of ``log_likelihood`` is the component for text in no language.
    """

    languages: list[str]
    log_likelihood: np.ndarray


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Count trigrams by language over all documents that are not held out and have text and language.

    The model has one column of 65,536 numbers per language, so its size depends on the number of languages alone.
    """
    small_transfers(docs.sparkSession)
    known = docs.where(~held_out(F.col(id_col)) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    languages = sorted(r[0] for r in known.select(lang_col).distinct().collect())
    number = {name: i for i, name in enumerate(languages)}
    buckets = 1 << TRIGRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(number), buckets), np.int64)
        for batch in small_batches(batches):
            names = np.array([number[x] for x in batch.column(0).to_pylist()])
            texts = batch.column(1).to_pylist()
            for start, block in _blocks(texts):
                bucket, _, text = _trigrams(block)
                flat = names[start + text] * buckets + bucket
                total += np.bincount(flat, minlength=total.size).reshape(total.shape)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    counts = tree_sum(known.select(lang_col, text_col).mapInArrow(count, "counts binary"), len(languages) * buckets)
    smoothed = counts.reshape(len(languages), buckets).T + 0.1
    nowhere = np.full((buckets, 1), -np.log(buckets))
    return LanguageModel(languages, np.hstack([np.log(smoothed / smoothed.sum(0)), nowhere]).astype(np.float32))


def _shares(likelihood: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the given shares; returns the shares and log-likelihood of every text.

    A language whose share starts at 0 stays out.
    """
    for _ in range(EM_ROUNDS):
        weight = likelihood * np.repeat(shares, sizes, 0)
        total = weight.sum(1)
        weight /= total[:, None]
        shares = np.add.reduceat(weight, starts, 0) / sizes[:, None]
    total = (likelihood * np.repeat(shares, sizes, 0)).sum(1)
    return shares, np.add.reduceat(np.log(total), starts)


def _choose(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Shares of the chosen languages for texts with ``sizes`` words each; ``words``: log-likelihoods by word."""
    n_texts, n_langs = len(sizes), words.shape[1]
    starts = np.cumsum(sizes) - sizes
    top = words.max(1, keepdims=True)
    likelihood = np.exp(np.maximum(words - top, -60))
    penalty = PENALTY * np.log(sizes + 1.0)
    shares, fit = _shares(likelihood, starts, sizes, np.full((n_texts, n_langs), 1 / n_langs))

    # most texts are in one language: settle those first
    alone = np.add.reduceat(words - top, starts, 0)
    best = alone.argmax(1)
    single = alone[np.arange(n_texts), best] >= fit - penalty
    result = np.zeros((n_texts, n_langs))
    result[single, best[single]] = 1
    left = np.flatnonzero(~single)
    shares, fit = np.where(shares[left] < 1e-3, 0, shares[left]), fit[left]
    while len(left):
        rows = np.repeat(np.isin(np.arange(n_texts), left), sizes)
        part, count = likelihood[rows], sizes[left]
        smallest = np.where(shares > 0, shares, 2).argmin(1)
        fewer = shares.copy()
        fewer[np.arange(len(left)), smallest] = 0
        possible = fewer.sum(1) > 0
        fewer[~possible] = shares[~possible]
        fewer /= fewer.sum(1, keepdims=True)
        tried, tried_fit = _shares(part, np.cumsum(count) - count, count, fewer)
        take = possible & (tried_fit >= fit - penalty[left])
        result[left[~take]] = shares[~take]
        left, shares, fit = left[take], tried[take], tried_fit[take]
    return result / result.sum(1, keepdims=True)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The languages of every whole text: ``id, lang, score, languages, shares, unknown_share``.

    ``lang`` is the language with the largest share and ``score`` that share; ``languages`` and ``shares`` list all
    that were chosen, and ``unknown_share`` is the part in none of them. Text that fits no language at all gets the
    likeliest language with score 0. A null text or one without a letter is ``und`` with score 0 and no languages, as
    is every text when the model knows no language.
    """
    names = np.array([*model.languages, UNDETERMINED], object)
    shared = docs.sparkSession.sparkContext.broadcast(model.log_likelihood)
    n_langs = len(model.languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in small_batches(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            shares = np.zeros((len(texts), n_langs + 1))
            likeliest = np.full(len(texts), n_langs)
            for start, block in _blocks(texts) if n_langs else ():
                bucket, begins, text = _trigrams(block)
                if not len(bucket):
                    continue
                first = np.flatnonzero(begins)
                words = np.add.reduceat(table[bucket], first, 0)
                found, sizes = np.unique(text[first], return_counts=True)
                shares[start + found] = _choose(words, sizes)
                likeliest[start + found] = np.add.reduceat(words[:, :n_langs], np.cumsum(sizes) - sizes, 0).argmax(1)
            known = shares[:, :n_langs]
            if n_langs:
                likeliest = np.where(known.max(1) > 0, known.argmax(1), likeliest)
            score = shares[np.arange(len(texts)), likeliest] * (likeliest < n_langs)
            row, lang = np.nonzero(known)
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(names[likeliest], pa.string()),
                    pa.array(score),
                    pa.ListArray.from_arrays(offsets, pa.array(names[lang], pa.string())),
                    pa.ListArray.from_arrays(offsets, pa.array(known[row, lang], pa.float64())),
                    pa.array(shares[:, n_langs]),
                ],
                ["id", "lang", "score", "languages", "shares", "unknown_share"],
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("lang", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("languages", T.ArrayType(T.StringType())),
            T.StructField("shares", T.ArrayType(T.DoubleType())),
            T.StructField("unknown_share", T.DoubleType()),
        ]
    )
    return texts_of(docs, id_col, text_col).mapInArrow(identify, schema)
