"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clearance.session import scratch_path

HELD_OUT_EVERY = 5
#: Partitions whose sums are added up in one step.
SUMMED_AT_ONCE = 16
BATCH_SETTING, BATCH_DEFAULT, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "500"


def small_transfers(spark: SparkSession) -> None:
    """Let Spark hand rows to Python in small batches: ten thousand texts at once take much memory on both sides.

    A session that sets its own batch size keeps it.
    """
    if spark.conf.get(BATCH_SETTING, BATCH_DEFAULT) == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def texts_of(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns ``id`` and ``text`` of a table, to be handed to Python."""
    small_transfers(df.sparkSession)
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def held_out(key: Column) -> Column:
    """True for the fifth of the rows that no model learns from: crc32 of the key as text is a multiple of five.

    A null key counts as held out.
    """
    return F.coalesce(F.crc32(key.cast("string")) % HELD_OUT_EVERY == 0, F.lit(True))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts at a time become Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tree_sum(partials: DataFrame, size: int, dtype=np.int64) -> np.ndarray:
    """Add up arrays of ``size`` numbers, one per row in a single binary column, on the executors.

    The sums of partitions are added up in groups until one is left, so few arrays meet in a task and the driver receives
    one, whatever the number of partitions.
    """

    def added(part: int, rows: Iterator[Row]) -> Iterator[tuple[int, np.ndarray]]:
        total = np.zeros(size, dtype)
        for row in rows:
            total += np.frombuffer(row[0], dtype)
        yield part, total

    groups = partials.rdd.getNumPartitions()
    sums = partials.rdd.mapPartitionsWithIndex(added)
    while groups > 1:
        groups = -(-groups // SUMMED_AT_ONCE)
        sums = sums.map(lambda x: (x[0] // SUMMED_AT_ONCE, x[1])).reduceByKey(np.add, groups)
    return next(iter(sums.values().collect()), np.zeros(size, dtype))


def best_places(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (line, column) of the ``k`` highest allowed scores of every line, ties by smaller id of the column."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, -k, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    return line[place < k], column[place < k]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and return the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
