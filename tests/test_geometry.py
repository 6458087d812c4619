import math

import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_rect_area_and_bbox(spark):
    r = G.rect(0, 0, 10, 5)
    assert one(spark, G.area(r)) == pytest.approx(50.0)
    bb = one(spark, G.bbox(r))
    assert (bb.xmin, bb.ymin, bb.xmax, bb.ymax) == (0.0, 0.0, 10.0, 5.0)


def test_buffer_of_segment_matches_closed_form(spark):
    # a zero-height rectangle is the segment (0,0)-(10,0); 8 segments per quarter circle give a 32-gon cap pair
    seg_buffer = G.buffer(G.intersection(G.rect(0, 0, 10, 0), G.rect(-1, -1, 11, 1)), 2.0)
    expected = 2 * 2 * 10 + 16 * 4 * math.sin(math.pi / 16)
    assert one(spark, G.area(seg_buffer)) == pytest.approx(expected, rel=1e-9)


def test_overlay_and_predicates(spark):
    a, b = G.rect(0, 0, 10, 10), G.rect(5, 5, 15, 15)
    assert one(spark, G.intersection_area(a, b)) == pytest.approx(25.0)
    assert one(spark, G.area(G.union_all(F.array(a, b)))) == pytest.approx(175.0)
    assert one(spark, G.area(G.difference(a, b))) == pytest.approx(75.0)
    assert one(spark, G.within(G.rect(1, 1, 2, 2), a)) is True
    assert one(spark, G.within(a, a)) is True
    assert one(spark, G.disjoint(a, G.rect(20, 20, 30, 30))) is True
    touching = G.rect(10, 0, 20, 10)
    assert one(spark, G.intersects(a, touching)) is True
    # touching polygons share only an edge: the polygonal part is empty
    assert one(spark, G.area(G.intersection_polygonal(a, touching))) == 0.0
    assert one(spark, G.is_empty(G.intersection_polygonal(a, touching))) is True
    assert one(spark, G.distance(G.point(13, 5), a)) == pytest.approx(3.0)
    assert one(spark, G.distance(G.point(3, 5), a)) == 0.0


def test_nulls_propagate(spark):
    null = F.lit(None).cast("binary")
    assert one(spark, G.area(null)) is None
    assert one(spark, G.intersection(null, G.rect(0, 0, 1, 1))) is None
    assert one(spark, G.buffer(G.rect(0, 0, 1, 1), F.lit(None).cast("double"))) is None
    assert one(spark, G.bbox(null)) is None


def test_mixed_collection_overlay(spark):
    # line through a square plus a touching point: the intersection is a collection of a line and a point
    line_and_point = G.intersection(G.buffer(G.rect(0, 0, 30, 0), 0.0), G.rect(0, 0, 1, 1))
    mixed = G.union_all(F.array(G.intersection(G.rect(0, 0, 10, 0), G.rect(2, -1, 4, 1)), G.point(20, 20)))
    assert one(spark, G.geom_type(mixed)) == "GeometryCollection"
    got = one(spark, G.length(G.intersection(mixed, G.rect(0, -5, 3, 5))))
    assert got == pytest.approx(1.0)
    assert one(spark, G.area(line_and_point)) is not None


def test_repair_invalid_bowtie(spark):
    # a self-intersecting "bow-tie" ring, written as WKB by hand
    import struct

    pts = [(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)]
    wkb = struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(pts)) + b"".join(struct.pack("<dd", *p) for p in pts)
    g = F.lit(bytearray(wkb))
    assert one(spark, G.is_valid(g)) is False
    fixed = G.make_valid(g)
    assert one(spark, G.is_valid(fixed)) is True
    assert one(spark, G.area(fixed)) == pytest.approx(50.0)


def test_clip_and_point_cover(spark):
    a = G.rect(0, 0, 10, 10)
    assert one(spark, G.area(G.clip_rect(a, 5, 5, 20, 20))) == pytest.approx(25.0)
    assert one(spark, G.covers_point(a, 10, 5)) is True
    assert one(spark, G.covers_point(a, 11, 5)) is False
