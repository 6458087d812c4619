import random

import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators import spatial
from clearance.operators.dissolve import dissolve, union_area
from clearance.operators.spatial import spatial_join


def rects(rng, n, span=1000.0, size=(1, 300)):
    out = []
    for i in range(n):
        x, y = rng.uniform(0, span), rng.uniform(0, span)
        w, h = rng.uniform(*size), rng.uniform(*size)
        out.append((i, float(int(x)), float(int(y)), float(int(x + w)), float(int(y + h))))
    return out


def to_df(spark, rows, key, geom):
    df = spark.createDataFrame(rows, f"{key} long, x0 double, y0 double, x1 double, y1 double")
    return df.select(key, G.rect("x0", "y0", "x1", "y1").alias(geom), "x0", "y0", "x1", "y1")


def brute(a, b):
    # closed rectangles intersect (touching included) when their ranges overlap on both axes
    return {(i, j) for i, ax0, ay0, ax1, ay1 in a for j, bx0, by0, bx1, by1 in b
            if ax0 <= bx1 and bx0 <= ax1 and ay0 <= by1 and by0 <= ay1}


@pytest.mark.parametrize("cell", [25.0, 100.0, 333.0, 5000.0])
def test_grid_join_equals_brute_force(spark, cell):
    rng = random.Random(11)
    a, b = rects(rng, 120), rects(rng, 150)
    left = to_df(spark, a, "a", "ga").select("a", "ga")
    right = to_df(spark, b, "b", "gb").select("b", "gb")
    # odd rows: a null and an empty geometry never pair
    extra = spark.createDataFrame([(1000, None)], "a long, ga binary").unionByName(
        spark.range(1).select(F.lit(1001).cast("long").alias("a"), G.intersection(G.rect(0, 0, 1, 1), G.rect(5, 5, 6, 6)).alias("ga"))
    )
    got = spatial_join(left.unionByName(extra), right, cell=cell, left_geom="ga", right_geom="gb")
    pairs = {(r.a, r.b) for r in got.select("a", "b").collect()}
    assert pairs == brute(a, b)
    assert got.count() == len(pairs)  # no pair twice


@pytest.mark.parametrize("large", [["gb"], ["ga", "gb"]])
def test_large_shapes_enter_the_cells_without_their_bytes(spark, monkeypatch, large):
    listed, explode_cells = [], spatial.explode_cells
    monkeypatch.setattr(spatial, "explode_cells", lambda df, *rest: listed.append(df.columns) or explode_cells(df, *rest))
    rng = random.Random(23)
    a, b = rects(rng, 120, size=(1, 30)), rects(rng, 40, size=(200, 600))
    b += [(100 + i, *row[1:]) for i, row in enumerate(b[:5])]  # repeated shapes
    left, right = to_df(spark, a, "a", "ga").select("a", "ga"), to_df(spark, b, "b", "gb").select("b", "gb")
    got = spatial_join(left, right, cell=25.0, left_geom="ga", right_geom="gb", large=large)
    rows = got.select("a", "b", G.area("gb").alias("m2")).collect()
    assert sorted((r.a, r.b) for r in rows) == sorted(brute(a, b))
    sizes = {i: (x1 - x0) * (y1 - y0) for i, x0, y0, x1, y1 in b}
    assert all(r.m2 == sizes[r.b] for r in rows)
    assert len(listed) == 2 and not any(set(large) & set(columns) for columns in listed)


@pytest.mark.parametrize("levels", [2, 4])
def test_levels_give_the_same_pairs_with_fewer_rows(spark, levels):
    rng = random.Random(31)
    a = rects(rng, 100, span=20_000, size=(1, 60)) + [(500 + r[0], *r[1:]) for r in rects(rng, 30, span=20_000, size=(100, 15_000))]
    b = [(i, *r[1:]) for i, r in enumerate(rects(rng, 40, span=20_000, size=(1, 900)) + rects(rng, 20, span=20_000, size=(500, 18_000)))]
    left, right = to_df(spark, a, "a", "ga").select("a", "ga"), to_df(spark, b, "b", "gb").select("b", "gb")
    got = spatial_join(left, right, cell=50.0, left_geom="ga", right_geom="gb", large=["gb"], levels=levels)
    assert sorted((r.a, r.b) for r in got.collect()) == sorted(brute(a, b))
    assert set(got.columns) == {"a", "ga", "b", "gb"}
    near = spatial_join(left, right, cell=50.0, left_geom="ga", right_geom="gb", predicate="bbox", within_distance=70.0, levels=levels)
    grown = [(i, x0 - 70, y0 - 70, x1 + 70, y1 + 70) for i, x0, y0, x1, y1 in a]
    assert sorted((r.a, r.b) for r in near.collect()) == sorted(brute(grown, b))
    boxed = spatial.with_bbox(right, "gb", "box")
    rows = spatial.explode_levels(boxed, "box", 50.0, levels, "_").count()
    assert rows * 10 < spatial.explode_cells(boxed, "box", 50.0, "cx", "cy").count()


def test_within_and_distance_joins(spark):
    rng = random.Random(5)
    a, b = rects(rng, 60, size=(1, 40)), rects(rng, 40, size=(100, 400))
    left = to_df(spark, a, "a", "ga").select("a", "ga")
    right = to_df(spark, b, "b", "gb").select("b", "gb")
    got = {(r.a, r.b) for r in spatial_join(left, right, cell=100.0, left_geom="ga", right_geom="gb",
                                            predicate="within").collect()}
    want = {(i, j) for i, ax0, ay0, ax1, ay1 in a for j, bx0, by0, bx1, by1 in b
            if bx0 <= ax0 and ax1 <= bx1 and by0 <= ay0 and ay1 <= by1}
    assert got == want
    near = spatial_join(left, right, cell=50.0, left_geom="ga", right_geom="gb", predicate="bbox",
                        within_distance=30.0).where(G.distance("ga", "gb") <= 30.0)
    near_pairs = {(r.a, r.b) for r in near.collect()}
    cross = left.crossJoin(right).where(G.distance("ga", "gb") <= 30.0)
    assert near_pairs == {(r.a, r.b) for r in cross.collect()}


def test_union_area_and_dissolve_match_one_union(spark):
    rng = random.Random(3)
    rows = [(k % 3,) + r[1:] for k, r in enumerate(rects(rng, 90, span=3000.0, size=(50, 900)))]
    df = spark.createDataFrame(rows, "k long, x0 double, y0 double, x1 double, y1 double").select(
        "k", G.rect("x0", "y0", "x1", "y1").alias("geom"))
    whole = df.groupBy("k").agg(G.area(G.union_all(F.collect_list("geom"))).alias("want"))
    for cell in (200.0, 1000.0):
        got = union_area(df, ["k"], "geom", cell=cell, out="got").join(whole, "k").collect()
        assert len(got) == 3
        for r in got:
            assert r.got == pytest.approx(r.want, rel=1e-9)
    d = dissolve(df, ["k"], "geom", cell=500.0).join(whole, "k").select(G.area("geom").alias("a"), "want").collect()
    for r in d:
        assert r.a == pytest.approx(r.want, rel=1e-9)
