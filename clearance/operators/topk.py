"""Top-k rows per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    spread: Sequence[str] = (), buckets: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), numbered 1..k in column ``rank``.

    Two rounds: each group is first split into ``buckets`` salted sub-groups (hashing the ``spread`` columns), whose
    own top k are kept; the final ranking then sees at most ``buckets * k`` rows per group. So a group holding a third
    of all rows is still sorted in many tasks.
    """
    groups = list(groups)
    if spread:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
        first = df.withColumn("_salt", salt)
        w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
        df = first.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_salt", "_r1")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
