"""Shards of nearly equal size by minimax contiguous partition.

Equal texts form one atomic group. The groups lie in the order of their text hash, and each shard takes a contiguous
stretch of that order. The smallest capacity that lets all groups fit into the given number of shards is found by
binary search, where each trial fills the shards greedily; the cuts of that capacity are the shards.

The search never holds all groups. It starts with the total sizes of a few thousand stretches of the hash range. A
trial that may cut a stretch anywhere gives a lower bound of the capacity, one that keeps stretches whole an upper
bound. Only stretches in which a cut may fall are looked at more closely, until both bounds meet.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearance.llm.common import stored

FIRST_BITS, MORE_BITS = 12, 8
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Stretch:
    """Groups whose hash shifted right by ``shift`` is ``cell``; from ``low`` to ``high``, ``size`` in all."""

    shift: int
    cell: int
    low: int
    high: int
    size: int

    @property
    def whole(self) -> bool:
        return self.low == self.high


def fill(ends: list[int], stretches: list[Stretch], capacity: int, shards: int, fluid: bool) -> list[int]:
    """Positions, as sizes from the start, up to which each shard is filled greedily.

    ``ends`` are the running totals of the stretches. With ``fluid``, a stretch of several groups may be cut anywhere.
    """
    cuts, at = [], 0
    for _ in range(shards):
        reach = at + capacity
        i = bisect_right(ends, reach)
        if i == len(ends):
            at = ends[-1]
        elif not fluid or stretches[i].whole:
            at = max(at, ends[i - 1] if i else 0)
        else:
            at = reach
        cuts.append(at)
    return cuts


def smallest_capacity(ends: list[int], stretches: list[Stretch], shards: int, fluid: bool) -> int:
    """The smallest capacity with which greedy filling takes in everything."""
    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(ends, stretches, middle, shards, fluid)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def shard_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First hash of every shard but the first, for ``groups`` with columns ``hash`` (unique) and ``size``."""

    def measure(rows: DataFrame, shift: int) -> list[Stretch]:
        cells = rows.groupBy(F.shiftright("hash", shift).alias("cell")).agg(F.min("hash"), F.max("hash"), F.sum("size"))
        return [Stretch(shift, *row) for row in cells.collect()]

    stretches = sorted(measure(groups, 64 - FIRST_BITS), key=lambda s: s.low)
    while stretches:
        ends = list(accumulate(s.size for s in stretches))
        least = smallest_capacity(ends, stretches, shards, fluid=True)
        most = smallest_capacity(ends, stretches, shards, fluid=False)
        if least == most:
            cuts = fill(ends, stretches, most, shards, fluid=False)[:-1]
            return [stretches[bisect_right(ends, cut)].low for cut in cuts if cut < ends[-1]]
        # large stretches first; then those between the earliest and the latest place of each cut
        closer = {i for i, s in enumerate(stretches) if not s.whole and s.size * 16 * shards > least}
        if not closer:
            early = fill(ends, stretches, least, shards, fluid=False)
            late = fill(ends, stretches, most, shards, fluid=True)
            for a, b in zip(early, late, strict=True):
                closer |= {i for i in range(bisect_right(ends, a), min(bisect_right(ends, b) + 1, len(ends))) if not stretches[i].whole}
        refined = [s for i, s in enumerate(stretches) if i not in closer]
        for shift in {stretches[i].shift for i in closer}:
            cells = [stretches[i].cell for i in closer if stretches[i].shift == shift]
            part = groups.where(F.shiftright("hash", shift).isin(cells))
            refined += measure(part, max(0, shift - MORE_BITS))
        stretches = sorted(refined, key=lambda s: s.low)
    return []


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents to ``shards`` shards so that the largest is as small as contiguous filling allows.

    A document's size is the UTF-8 length of its text plus 1; a null text counts as empty. Equal texts always share a
    shard. With fewer groups than shards, some shards stay empty. Within a shard, ``slot`` numbers the documents from
    0 without gaps in an order that mixes the groups. Null and repeated ids and repeated rows take slots like others.

    Returns ``id, size, text_crc32, shard, slot``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    rows = docs.select(
        F.col(id_col).alias("id"), size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash")
    )
    rows = stored(rows, "shard-sizes")
    groups = stored(rows.groupBy("hash").agg(F.sum("size").alias("size")), "shard-groups")

    shard: Column = F.lit(0)
    for first in shard_cuts(groups, shards):
        shard = shard + (F.col("hash") >= first).cast("int")
    bucket = F.pmod(F.xxhash64("id", "hash"), F.lit(SLOT_BUCKETS))
    placed = rows.withColumn("shard", shard).withColumn("bucket", bucket)

    # slots: number the rows of every small bucket, then shift by the rows in the shard's earlier buckets
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").count()
    offsets = offsets.select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id", "hash")) - 1
    numbered = placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "bucket"])
    return numbered.select("id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number")).alias("slot"))
