"""Exact duplicates by sorting the corpus by content.

Texts are normalised (ASCII letters lower-cased, null taken as empty) and dealt to range partitions at splitters that
Spark samples from the data. Each partition is sorted externally, which places equal texts side by side, and one pass
compares every text in full with its neighbour.

The sort key is (first bytes, SHA-256, text, id). The sampled splitters therefore stay small however long the texts
are, and because the id takes part, a text that fills a third of the corpus is spread over many partitions. Only the
first and last run of a partition can continue elsewhere; these few runs are joined by their SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.llm.common import small_transfers, stored

HEAD_BYTES = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        body = pc.ascii_lower(batch.column("body")).cast(pa.binary())
        digest = pa.array([hashlib.sha256(x.as_buffer()).digest() for x in body], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), digest, body], ["id", "digest", "body"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in a sorted partition: every row with its run's size and first id."""
    part = TaskContext.get().partitionId()
    names = ["id", "digest", "part", "first", "keep", "size", "edge"]

    def rows(pieces: list[pa.RecordBatch], edge: bool) -> pa.RecordBatch:
        table = pa.Table.from_batches(pieces).combine_chunks()
        n = len(table)
        ids = table.column("id").combine_chunks()
        first = pa.array([True] + [False] * (n - 1))
        keep = pa.repeat(ids[0], n)
        columns = [ids, table.column("digest").combine_chunks(), pa.repeat(pa.scalar(part, pa.int32()), n), first, keep]
        columns += [pa.repeat(pa.scalar(n, pa.int64()), n), pa.repeat(pa.scalar(edge), n)]
        return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], names)

    open_run: list[pa.RecordBatch] = []
    last = None
    is_first_run = True
    for batch in batches:
        if not batch.num_rows:
            continue
        body, keys = batch.column("body"), batch.select(["id", "digest"])
        changed = pc.not_equal(body.slice(1), body.slice(0, len(body) - 1)).to_numpy(zero_copy_only=False)
        starts = [i + 1 for i in changed.nonzero()[0].tolist()]
        if last is None or body[0].as_py() != last:
            starts.insert(0, 0)
        done, at = [], 0
        for start in starts:
            if start > at:
                open_run.append(keys.slice(at, start - at))
            if open_run:
                done.append(rows(open_run, is_first_run))
                is_first_run = False
            open_run, at = [], start
        open_run.append(keys.slice(at))
        last = body[len(body) - 1].as_py()
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if open_run:
        yield rows(open_run, True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts the row with the
    largest id stays; null ids come last, and of repeated rows with that id exactly one stays. Other columns are
    ignored; an empty table gives an empty result.

    Returns ``id, keep_id, group_size, kept, digest`` (SHA-256 of the normalised text).
    """
    small_transfers(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    body = F.coalesce(F.col(text_col), F.lit("")).alias("body")
    keyed = T.StructType([T.StructField("id", id_type), T.StructField("digest", T.BinaryType()), T.StructField("body", T.BinaryType())])
    texts = docs.select(F.col(id_col).alias("id"), body).mapInArrow(_normalised, keyed)

    order = [F.substring("body", 1, HEAD_BYTES), F.col("digest"), F.desc_nulls_last("id")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order[:2], "body", order[2])
    run = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("digest", T.BinaryType()),
            T.StructField("part", T.IntegerType()),
            T.StructField("first", T.BooleanType()),
            T.StructField("keep", id_type),
            T.StructField("size", T.LongType()),
            T.StructField("edge", T.BooleanType()),
        ]
    )
    runs = stored(ordered.mapInArrow(_runs, run), "content-sort")

    # at most two runs per partition touch its edges, so this table stays small at any input size
    edges = runs.where("edge and first").groupBy("digest").agg(
        F.sum("size").alias("all_size"), F.min(F.struct("part", "keep")).alias("head")
    )
    edges = edges.select(F.col("digest").alias("edge_digest"), "all_size", "head")
    joined = runs.join(F.broadcast(edges), F.col("edge") & (F.col("digest") == F.col("edge_digest")), "left")
    whole = F.col("edge_digest").isNull()
    return joined.select(
        "id",
        F.when(whole, F.col("keep")).otherwise(F.col("head.keep")).alias("keep_id"),
        F.when(whole, F.col("size")).otherwise(F.col("all_size")).alias("group_size"),
        (F.col("first") & (whole | (F.col("part") == F.col("head.part")))).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their exact copies, all columns kept; see :func:`exact_duplicates` for what is equal.

    Rows are matched by id and text digest, so repeated ids with different texts are told apart. Of rows repeated
    with the same id and text one stays.
    """
    def key(number: Column, digest: Column) -> Column:
        return F.concat(F.coalesce(F.concat(F.lit("="), number.cast("string")), F.lit("")), F.lit("|"), digest)

    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(key(F.col("id"), F.lower(F.hex("digest"))).alias("key"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    # lower() is much faster than translate() and equal to it on texts of ASCII characters only
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    rows = docs.select(F.struct("*").alias("row"), key(F.col(id_col), F.sha2(plain, 256)).alias("key"))
    return rows.join(kept, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
