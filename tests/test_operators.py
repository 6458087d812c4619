import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from clearance.operators.components import connected_components
from clearance.operators.latest import latest_by_key, upsert_latest
from clearance.operators.topk import top_k_per_group
from clearance.operators.writes import read_partitioned


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


def test_components_match_union_find(spark):
    rng = random.Random(2)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(220)]
    # a long chain: many rounds for plain label propagation
    edges += [(i, i + 1) for i in range(100, 160)]
    nodes = spark.range(n).select(F.col("id").alias("node"))
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert got == union_find(n, edges)


@pytest.mark.parametrize("chain", [(0, 1, 4, 3, 5, 2), (0, 2, 3, 4, 1, 5), (0, 2, 3, 5, 4, 1)])
def test_a_chain_between_two_roots_is_one_component(spark, chain):
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    nodes = spark.range(6).select(F.col("id").alias("node"))
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}


def test_latest_by_key_late_rows_and_repeats(spark):
    def t(d):
        return dt.datetime(2020, 1, d)

    rows = [("A", "v1", t(1)), ("A", "v2", t(5)), ("A", "v2", t(5)), ("A", "late", t(3)), ("B", "only", t(2)),
            ("C", None, None), ("C", "dated", t(1))]
    df = spark.createDataFrame(rows, "cleabs string, v string, date_modification timestamp")
    got = {r.cleabs: r.v for r in latest_by_key(df).collect()}
    assert got == {"A": "v2", "B": "only", "C": "dated"}
    held = latest_by_key(df)
    incoming = spark.createDataFrame([("A", "older", t(4)), ("B", "newer", t(9))], df.schema)
    got2 = {r.cleabs: r.v for r in upsert_latest(held, incoming).collect()}
    assert got2 == {"A": "v2", "B": "newer", "C": "dated"}


def test_top_k_per_group(spark):
    rng = random.Random(4)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"k{i:04d}", float(rng.randrange(50))) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 5, spread=["k"], buckets=8).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ranked)})
    assert {(r.g, r.rank): r.k for r in got} == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_latest_equals_full_merge(spark, request, which):
    from clearance.sources.layers import Layers

    roads = Layers(spark, request.getfixturevalue(which)).troncon_de_route
    half = F.pmod(F.xxhash64(*[F.col(c) for c in roads.columns]), F.lit(2)) == 0
    held = latest_by_key(roads.where(half))
    got = upsert_latest(held, roads.where(~half))
    want = latest_by_key(roads)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_partitioned_tables_are_listed_by_few_tasks(spark, tmp_path):
    sc, path = spark.sparkContext, str(tmp_path / "table")
    n = 3 * sc.defaultParallelism + 33
    spark.range(n).select("id", F.lpad(F.col("id").cast("string"), 5, "0").alias("insee")).coalesce(4).write.partitionBy("insee").parquet(path)
    sc.setJobGroup("listing", "folders of the table")
    table = read_partitioned(spark, path, [("id", LongType()), ("insee", StringType())])
    sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in sc.statusTracker().getJobIdsForGroup("listing") for s in sc.statusTracker().getJobInfo(job).stageIds]
    assert stages
    assert all(sc.statusTracker().getStageInfo(s).numTasks <= 2 * sc.defaultParallelism for s in stages)
    assert table.where(F.col("insee") == F.lpad(F.col("id").cast("string"), 5, "0")).count() == n
