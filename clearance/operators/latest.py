"""Merge re-delivered feature versions into one current row per identifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str = "cleabs", stamp: str = "date_modification") -> DataFrame:
    """One row per ``key``: the row with the greatest ``stamp`` (ties: the greatest full row, deterministically).

    Implemented as a ``max`` over a struct led by the stamp, a plain aggregate with map-side partial aggregation, so a
    segment delivered many times never gathers its copies in one task. Late deliveries (older stamps) lose; exact
    repeats collapse. Rows with a null stamp lose to any stamped row.
    """
    others = [c for c in df.columns if c not in (key, stamp)]
    packed = F.struct(F.col(stamp).alias("_s"), *[F.col(c) for c in others]).alias("_v")
    best = df.groupBy(key).agg(F.max(packed).alias("_v"))
    return best.select(key, *[F.col("_v._s").alias(stamp) if c == stamp else F.col(f"_v.{c}") for c in _order(df, key)])


def _order(df: DataFrame, key: str) -> Sequence[str]:
    return [c for c in df.columns if c != key]


def upsert_latest(held: DataFrame, incoming: DataFrame, key: str = "cleabs", stamp: str = "date_modification") -> DataFrame:
    """New held table after merging a batch of deliveries: per key, the newest of held and incoming rows.

    ``held`` has one row per key. Only the keys the batch carries are merged: held rows of other keys pass through an
    anti join (which adaptive execution broadcasts when the batch is small), so the held table is not re-aggregated.
    """
    incoming = incoming.select(*held.columns)
    keys = incoming.select(key).distinct()
    untouched = held.join(keys, key, "left_anti")
    touched = held.join(keys, key, "left_semi")
    merged = latest_by_key(touched.unionByName(incoming), key, stamp).select(*held.columns)
    return untouched.select(*held.columns).unionByName(merged)
