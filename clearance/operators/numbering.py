"""Gapless numbering of rows in a given order, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clearance.operators.writes import stored_rows

#: ``monotonically_increasing_id`` keeps the row's place within its partition in so many low bits.
_PLACE_BITS = 33


def numbered(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "position") -> DataFrame:
    """``df`` with the place of each row in its group, 1, 2, 3 ... by ascending ``order``; null is a group of its own.

    Rows are sorted into range partitions and stored, so that their places stay fixed. A group may spread over many
    partitions: each then continues where the one before it ends, which only takes one count per partition and group. Rows
    equal in ``order`` are numbered by their other columns, so the input's own order changes nothing.
    """
    groups, by = list(groups), [*groups, *order]
    by += [c for c, kind in df.dtypes if c not in by and not kind.startswith("map")]
    rows = df.repartitionByRange(*by).sortWithinPartitions(*by)
    rows = rows.withColumn("_part", F.spark_partition_id())
    rows = rows.withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
    rows = stored_rows(rows, "numbered-rows")
    runs = rows.groupBy("_part", *groups).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    runs = runs.select(F.col("_part").alias("_p"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first", "_before")
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = rows.join(runs, same)
    return joined.select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_before") + 1).alias(out))
