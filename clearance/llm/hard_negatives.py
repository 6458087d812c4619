"""Hard negatives: rows of another label that score close to an anchor's positives, found by exact integer products.

Vectors become integers. A block of candidates is *packed*: the components of several candidates are biased to be
non-negative and laid side by side into the fields of one wide integer, so that one multiplication with an anchor's
component serves them all. Fields are as wide as the largest possible sum, hence they never run into each other, and the
exact inner products are read from them at the end.

Every anchor is held against every row, in blocks: first for its best rows of the same label, then for the rows of other
labels whose scores lie in the range that each of these sets. Blocks give only their best rows on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearance.llm.common import best_places, stored
from clearance.operators.topk import top_k_per_group

SCALE = 256
ROWS_IN_BLOCK, ANCHORS_IN_BLOCK = 2048, 512
#: Anchors multiplied at a time, so that their sums stay in the processor's cache.
ANCHORS_AT_ONCE = 64
#: Groups that the blocks of candidates are dealt to; every block of anchors goes to each of them once.
LANES = 64
BLOCK = pa.schema(
    [("lane", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "limits", "parts")), ("width", pa.int32())]
)


def packed_scores(anchors: np.ndarray, rows: np.ndarray, peak: int) -> np.ndarray:
    """Inner products of every anchor with every row, for integer components of at most ``peak`` in size."""
    length = rows.shape[1]
    bits = max(1, (length * (2 * peak) ** 2).bit_length())
    fields = max(1, 64 // bits)
    kind = np.uint64 if bits <= 64 else object
    biased = (rows.astype(object if kind is object else np.int64) + peak).astype(kind)
    packed = np.zeros((-(-len(rows) // fields), length), kind)
    for field in range(fields):
        part = biased[field::fields]
        packed[: len(part)] += part << kind(bits * field) if kind is np.uint64 else part
    packed = np.ascontiguousarray(packed.T)
    factors = (anchors.astype(object if kind is object else np.int64) + peak).astype(kind)
    sums = np.zeros((len(anchors), packed.shape[1]), kind)
    for component in range(length):
        sums += factors[:, component, None] * packed[component]
    # (a + p)(x + p) summed up is a.x plus what the biases add
    of_rows = rows.sum(1) * peak + length * peak * peak
    of_anchors = anchors.sum(1)[:, None] * peak
    scores = np.empty((len(anchors), len(rows)), np.int64)
    for field in range(fields):
        found = (sums >> kind(bits * field)) & kind((1 << bits) - 1) if kind is np.uint64 else sums
        width = len(range(field, len(rows), fields))
        scores[:, field::fields] = found[:, :width].astype(np.int64) - of_anchors - of_rows[field::fields]
    return scores


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``id, label, parts, limits`` in blocks of at most ``size``; ``limits`` has the same length in all rows."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                some = batch.slice(start, size)
                parts = some.column("parts")
                lengths = np.diff(parts.offsets.to_numpy())
                matrix = np.zeros((len(parts), max(lengths.max(), 1)), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = parts.flatten().to_numpy()
                lane += 1
                columns = (some.column("id"), some.column("label"), some.column("limits").flatten())
                ids, labels, limits = (c.to_numpy().astype(np.int64).tobytes() for c in columns)
                small = matrix.astype(np.min_scalar_type(-1 - int(np.abs(matrix).max()))).tobytes()
                row = {"lane": lane % LANES, "ids": ids, "labels": labels, "limits": limits, "parts": small, "width": matrix.shape[1]}
                yield pa.RecordBatch.from_pylist([row], BLOCK)

    return rows.mapInArrow(block, "lane int, ids binary, labels binary, limits binary, parts binary, width int")


def _read(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, labels, limits and components of every block of one side."""
    for row in batch.select([side + c for c in BLOCK.names[1:]]).to_pylist():
        ids, labels, limits, parts, width = row.values()
        ids, labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        parts = np.frombuffer(parts, f"i{len(parts) // (len(ids) * width)}").reshape(len(ids), width).astype(np.int64)
        yield ids, labels, np.frombuffer(limits, np.int64).reshape(len(ids), -1), parts


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """For a few anchors at a time: their ids, labels and limits, a block's ids and labels, and all scores."""
    for batch in batches:
        for (a_ids, a_labels, limits, a_parts), (ids, labels, _, parts) in zip(_read(batch, "a_"), _read(batch, "")):
            width = max(a_parts.shape[1], parts.shape[1])
            a_parts, parts = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a_parts, parts))
            peak = int(max(np.abs(a_parts).max(), np.abs(parts).max(), 1))
            for start in range(0, len(a_ids), ANCHORS_AT_ONCE):
                some = slice(start, start + ANCHORS_AT_ONCE)
                yield a_ids[some], a_labels[some], limits[some], ids, labels, packed_scores(a_parts[some], parts, peak)


def _pairs(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of candidates."""
    renamed = anchors.select(*(F.col(c).alias(f"a_{c}") for c in BLOCK.names[1:]))
    copies = renamed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    return copies.join(candidates, "lane").drop("lane")


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a range of the positive's score.

    A component x counts as ``floor(256 * x)``, a score is the integer inner product with the anchor. Positives are the
    ``positives`` other rows of the anchor's label with the highest scores; negatives are the ``negatives`` rows of other
    labels with the highest scores between ``lowest`` and ``highest`` percent of the positive's. Ties go to smaller ids.

    ``anchors`` has the columns of ``vectors``. Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. A vector shorter than another is filled up with zeros. Rows repeated with one id count once.
    Anchors without positives or negatives have no rows. Components must stay below 2**31 after scaling.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        parts = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
        kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
        row = F.struct(F.col(label_col).cast("long").alias("label"), parts.alias("parts"))
        return kept.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")

    none = F.array().cast("array<long>").alias("limits")
    rows = stored(_blocks(usable(vectors).select("*", none), ROWS_IN_BLOCK), "vector-blocks")
    asked = stored(usable(anchors), "anchors")

    def same_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a_ids, a_labels, _, ids, labels, scores in _scored(batches):
            other = (a_labels[:, None] == labels) & (a_ids[:, None] != ids)
            line, column = best_places(scores, other, ids, positives)
            found = {"anchor_id": a_ids[line], "positive_id": ids[column], "positive_score": scores[line, column]}
            yield pa.RecordBatch.from_pydict(found)

    chosen = _pairs(_blocks(asked.select("*", none), ANCHORS_IN_BLOCK), rows)
    chosen = chosen.mapInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
    order = [F.desc("positive_score"), F.col("positive_id")]
    chosen = top_k_per_group(chosen, ["anchor_id"], order, positives, spread=["positive_id"], rank="place")
    chosen = stored(chosen, "positives")

    # a negative score sets an empty range, so it also fills the places of missing positives
    by_place = F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    limits = F.slice(F.concat(by_place, F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    ranged = asked.join(chosen.groupBy(F.col("anchor_id").alias("id")).agg(limits.alias("limits")), "id")

    def other_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a_ids, a_labels, limits, ids, labels, scores in _scored(batches):
            apart = a_labels[:, None] != labels
            for place in range(positives):
                limit = limits[:, place, None]
                fits = apart & (lowest * limit <= 100 * scores) & (100 * scores <= highest * limit)
                line, column = best_places(scores, fits, ids, negatives)
                found = {"anchor_id": a_ids[line], "place": np.full(len(line), place + 1, np.int32),
                         "negative_id": ids[column], "negative_score": scores[line, column]}
                yield pa.RecordBatch.from_pydict(found)

    found = _pairs(_blocks(ranged, ANCHORS_IN_BLOCK), rows)
    found = found.mapInArrow(other_labels, "anchor_id long, place int, negative_id long, negative_score long")
    order = [F.desc("negative_score"), F.col("negative_id")]
    found = top_k_per_group(found, ["anchor_id", "place"], order, negatives, spread=["negative_id"])
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
