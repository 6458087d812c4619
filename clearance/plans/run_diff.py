"""Comparison of two runs of the obligation jobs, to review one before it replaces the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Areas (m²) closer than this are equal: runs may round differently.
SAME_AREA_M2 = 0.01
PUBLISHED, RERUN = "published", "rerun"

RUN_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("run", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("insee", T.StringType()), T.StructField("geo_parcelle", T.StringType()),
    T.StructField("oblige", T.StringType()), T.StructField("surface_m2", T.DoubleType()),
])


def obligation_run_diff_from(rows: DataFrame, before: str = PUBLISHED, after: str = RERUN) -> DataFrame:
    """Per commune and kind, the obligations that only one run has and those that both have with another extent.

    An obligation is what one party owes on one parcel under one kind; a missing party is a party. Ids are given anew by
    each run, so obligations are matched by content: one aggregation counts the rows and area of both runs side by side,
    and no join is needed. A missing area counts as 0.
    """

    def side(run: str, n: str, m2: str) -> list:
        ours = F.col("run") == run
        return [
            F.count_if(ours).alias(n),
            F.sum(F.when(ours, F.coalesce("surface_m2", F.lit(0.0))).otherwise(0.0)).alias(m2),
        ]

    both = rows.where(F.col("run").isin(before, after)).groupBy("insee", "kind", "geo_parcelle", "oblige")
    both = both.agg(*side(before, "n_old", "m2_old"), *side(after, "n_new", "m2_new"))
    added, removed = F.col("n_old") == 0, F.col("n_new") == 0
    moved = F.abs(F.col("m2_new") - F.col("m2_old")) > SAME_AREA_M2
    changed = ~added & ~removed & ((F.col("n_old") != F.col("n_new")) | moved)

    def total(which, value) -> F.Column:
        return F.sum(F.when(which, value).otherwise(F.lit(0)))

    return both.groupBy("insee", "kind").agg(
        total(added, F.col("n_new")).alias("added_rows"), total(added, F.col("m2_new")).alias("added_m2"),
        total(removed, F.col("n_old")).alias("removed_rows"), total(removed, F.col("m2_old")).alias("removed_m2"),
        total(changed, F.col("n_new")).alias("changed_rows"),
        total(changed, F.col("m2_new") - F.col("m2_old")).alias("changed_m2"),
    )


def obligation_run_diff(spark: SparkSession, root: str) -> DataFrame:
    """What a rerun would add, remove and change per commune and kind, from the rows kept of both runs."""
    return obligation_run_diff_from(spark.read.schema(RUN_SCHEMA).parquet(f"{root.rstrip('/')}/obligation_run.parquet"))


# Reference SQL (DuckDB).
OBLIGATION_RUN_DIFF_SQL = """
with o as (
  select insee, kind, geo_parcelle, oblige,
         count(*) filter (run = 'published') as n_old, count(*) filter (run = 'rerun') as n_new,
         coalesce(sum(surface_m2) filter (run = 'published'), 0) as m2_old,
         coalesce(sum(surface_m2) filter (run = 'rerun'), 0) as m2_new
  from obligation_run group by insee, kind, geo_parcelle, oblige
), d as (
  select *, n_old > 0 and n_new > 0 and (n_old <> n_new or abs(m2_new - m2_old) > 0.01) as changed from o
)
select insee, kind,
       coalesce(sum(n_new) filter (n_old = 0), 0) as added_rows, coalesce(sum(m2_new) filter (n_old = 0), 0) as added_m2,
       coalesce(sum(n_old) filter (n_new = 0), 0) as removed_rows, coalesce(sum(m2_old) filter (n_new = 0), 0) as removed_m2,
       coalesce(sum(n_new) filter (changed), 0) as changed_rows,
       coalesce(sum(m2_new - m2_old) filter (changed), 0) as changed_m2
from d group by insee, kind
"""
