"""Ranked lexical search: item bundles travel through the owners of their terms and gather integer scores on the way.

One pass over the corpus turns it into blocks of documents with postings for the terms that the items ask for, and gives
the exact statistics that weigh them. Terms are dealt to *owners*, rare terms first. A bundle of items then visits, for
every block, one owner after the other: each stage cogroups the bundle's accumulators -- the documents found so far with
their sums -- with the owner's postings and adds what its terms contribute. All sums are 64-bit integers, so the order of
the stages changes nothing. The last stage hands on the best documents of the block for each item, from which the final
ranking is chosen.

A task holds one block and one bundle at a time, whose sizes are fixed, however frequent a term is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearance.llm.common import best_places, small_batches, stored, texts_of, tree_sum
from clearance.operators.topk import top_k_per_group

OWNERS = 4
DOCS_IN_BLOCK, ITEMS_IN_BUNDLE = 2048, 256
#: Terms, counted per item, that are searched for in one pass; further items take further passes.
TERMS_IN_PASS = 1_000_000
NO_ID = np.iinfo(np.int64).min

#: Letters A-Z become small, digits, small letters and all bytes of other characters stay; the rest separates terms.
_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_BYTES).split()


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct pairs of an item and a term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [set(terms(text or b"")) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            owners = np.repeat(batch.column("id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({"item": owners, "term": pa.array([t for x in found for t in x], pa.binary())})

    named = texts_of(items.where(F.col(item_col).isNotNull()).withColumn(item_col, F.col(item_col).cast("long")), item_col, text_col)
    return named.mapInArrow(split, "item long, term binary").distinct()


def _posting_blocks(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents in blocks: their ids and lengths, and one posting per document and known term."""
    # numbered from one, so that words without a number can be filtered out at once
    known = texts.sparkSession.sparkContext.broadcast({term: i + 1 for term, i in vocabulary.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, find = TaskContext.get().partitionId() << 32, known.value.get
        ids, lengths, cells, counts = [], [], [], []

        def block() -> pa.RecordBatch:
            cell = np.concatenate(cells)
            row = {"block": number, "ids": np.array(ids, np.int64), "lengths": np.array(lengths, np.int64)}
            row |= {"docs": (cell >> 32).astype(np.int32), "terms": cell.astype(np.int32), "counts": np.concatenate(counts).astype(np.int32)}
            return pa.RecordBatch.from_pylist([{k: v if k == "block" else v.tobytes() for k, v in row.items()}])

        for batch in small_batches(batches):
            owners = batch.column("id").fill_null(NO_ID).to_pylist()
            for owner, text in zip(owners, batch.column("text").cast(pa.binary()), strict=True):
                words = terms(text.as_py() or b"")
                found, times = np.unique(np.fromiter(filter(None, map(find, words)), np.int64), return_counts=True)
                cells.append(found - 1 | len(ids) << 32)
                counts.append(times)
                ids.append(owner)
                lengths.append(len(words))
                if len(ids) == DOCS_IN_BLOCK:
                    yield block()
                    number += 1
                    ids, lengths, cells, counts = [], [], [], []
        if ids:
            yield block()

    columns = "block long, ids binary, lengths binary, docs binary, terms binary, counts binary"
    return texts.mapInArrow(scan, columns)


def _statistics(blocks: DataFrame, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents with repeats, and the documents that hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for lengths, found in zip(batch.column("lengths").to_pylist(), batch.column("terms").to_pylist(), strict=True):
                lengths = np.frombuffer(lengths, np.int64)
                total[:2] += np.count_nonzero(lengths), lengths.sum()
                total[2:] += np.bincount(np.frombuffer(found, np.int32), minlength=n_terms)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    total = tree_sum(blocks.select("lengths", "terms").mapInArrow(count, "counts binary"), n_terms + 2)
    return int(total[0]), int(total[1]), total[2:]


def _owned_postings(blocks: DataFrame, n_docs: int, n_words: int, holding: np.ndarray, owner: np.ndarray) -> DataFrame:
    """The postings of each block by the owner of their terms, sorted by term, with what they add to a score."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    shared = blocks.sparkSession.sparkContext.broadcast((weights, owner))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, owner = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], np.int64)
                docs, found, times = (np.frombuffer(row[c], np.int32) for c in ("docs", "terms", "counts"))
                spread = 50 + 50 * lengths * n_docs // max(n_words, 1)
                times = times.astype(np.int64)
                gains = weights[found] * (1_000_000_000 * times // (1000 * times + 20 * spread[docs]))
                order = np.argsort(found, kind="stable")
                order = order[np.argsort(owner[found[order]], kind="stable")]
                bounds = np.searchsorted(owner[found[order]], np.arange(OWNERS + 1))
                for stage in range(OWNERS):
                    part = order[bounds[stage] : bounds[stage + 1]]
                    held = {"terms": found[part].tobytes(), "docs": docs[part].tobytes(), "gains": gains[part].tobytes()}
                    yield pa.RecordBatch.from_pylist([{"block": row["block"], "owner": stage} | held], _OWNED)

    return blocks.mapInArrow(deal, "block long, owner int, terms binary, docs binary, gains binary")


_OWNED = pa.schema([("block", pa.int64()), ("owner", pa.int32()), *((c, pa.binary()) for c in ("terms", "docs", "gains"))])
_CARRIED = pa.schema([("block", pa.int64()), ("bundle", pa.int32()), *((c, pa.binary()) for c in ("ids", "asked", "places", "sums"))])
_FOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _visit(carried: pa.Table, owned: pa.Table) -> tuple[dict, np.ndarray]:
    """A bundle's sums in one block after a visit: a line per item and a column per document."""
    state = carried.to_pylist()[0]
    asked = np.frombuffer(state["asked"], np.int32).reshape(2, -1)
    sums = np.zeros((ITEMS_IN_BUNDLE, len(state["ids"]) // 8), np.int64)
    sums.ravel()[np.frombuffer(state["places"], np.int32)] = np.frombuffer(state["sums"], np.int64)
    for row in owned.to_pylist():
        found, docs, gains = (np.frombuffer(row[c], t) for c, t in (("terms", np.int32), ("docs", np.int32), ("gains", np.int64)))
        wanted = np.unique(asked[1])
        starts, ends = np.searchsorted(found, wanted), np.searchsorted(found, wanted, "right")
        first, last = np.searchsorted(asked[1], wanted), np.searchsorted(asked[1], wanted, "right")
        for k in np.flatnonzero(ends > starts):
            at = slice(starts[k], ends[k])
            sums[asked[0, first[k] : last[k], None], docs[at]] += gains[at]
    return state, sums


def _add(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
    state, sums = _visit(carried, owned)
    places = np.flatnonzero(sums)
    state |= {"places": places.astype(np.int32).tobytes(), "sums": sums.ravel()[places].tobytes()}
    return pa.Table.from_pylist([state], _CARRIED)


def _search(texts: DataFrame, wanted: list, k: int) -> DataFrame:
    """The best documents of every item: ``item, doc_id, score, rank``; ``wanted`` lists pairs of an item and a term."""
    spark = texts.sparkSession
    if not wanted:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    names = sorted({row.item for row in wanted})
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(row.term) for row in wanted}))}
    blocks = stored(_posting_blocks(texts, vocabulary), "posting-blocks")
    n_docs, n_words, holding = _statistics(blocks, len(vocabulary))
    # rare terms belong to the first owners, and all owners hold about as many postings
    by_rarity = np.argsort(holding, kind="stable")
    owner = np.empty(len(vocabulary), np.int64)
    share = np.cumsum(holding[by_rarity]) - holding[by_rarity]
    owner[by_rarity] = share * OWNERS // max(int(holding.sum()), 1)
    postings = stored(_owned_postings(blocks, n_docs, n_words, holding, owner), "owned-postings")

    number = {item: i for i, item in enumerate(names)}
    pairs = np.array([(number[row.item], vocabulary[bytes(row.term)]) for row in wanted], np.int32).reshape(-1, 2)
    pairs = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))]
    n_bundles = -(-len(names) // ITEMS_IN_BUNDLE)
    bundles = [pairs[pairs[:, 0] // ITEMS_IN_BUNDLE == b] - [b * ITEMS_IN_BUNDLE, 0] for b in range(n_bundles)]
    asked = spark.createDataFrame([(b, bytearray(x.T.astype(np.int32).tobytes())) for b, x in enumerate(bundles)], "bundle int, asked binary")
    every = F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1))).alias("bundle")
    nothing = F.lit(b"")
    state = blocks.select("block", every, "ids").join(asked, "bundle")
    state = state.select("block", "bundle", "ids", "asked", nothing.alias("places"), nothing.alias("sums"))

    def choose(key: tuple, carried: pa.Table, owned: pa.Table) -> pa.Table:
        state, sums = _visit(carried, owned)
        ids = np.frombuffer(state["ids"], np.int64)
        line, column = best_places(sums, (sums > 0) & (ids != NO_ID), ids, k)
        items = (line + state["bundle"] * ITEMS_IN_BUNDLE).astype(np.int32)
        return pa.Table.from_arrays([pa.array(x) for x in (items, ids[column], sums[line, column])], schema=_FOUND)

    for stage in range(OWNERS):
        owned = postings.where(F.col("owner") == stage).select("*", every)
        step = state.groupBy("block", "bundle").cogroup(owned.groupBy("block", "bundle"))
        if stage < OWNERS - 1:
            state = step.applyInArrow(_add, "block long, bundle int, ids binary, asked binary, places binary, sums binary")
    best = step.applyInArrow(choose, "item int, doc_id long, score long")
    best = top_k_per_group(best, ["item"], [F.desc("score"), F.col("doc_id")], k, spread=["doc_id"])
    named = spark.createDataFrame([(i, item) for i, item in enumerate(names)], "item int, item_id long")
    return best.join(named, "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    A document scores for every distinct term it shares with the item: more for rare terms and for repeats, less in a
    long document. Equal scores rank by smaller id; documents without a common term are not listed. Null texts have no
    terms. Documents without an id count in the statistics only, repeated rows are ranked each. Items without an id are
    left out, rows with the same item id are one item. Ids are whole numbers. Other columns are ignored.
    """
    texts = texts_of(docs.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col)
    wanted = stored(_item_terms(items, item_col, item_text_col), "item-terms")
    passes = -(-max(wanted.count(), 1) // TERMS_IN_PASS)
    turn = F.pmod(F.xxhash64("item"), F.lit(passes))
    return reduce(DataFrame.unionByName, (_search(texts, wanted.where(turn == p).collect(), k) for p in range(passes)))
