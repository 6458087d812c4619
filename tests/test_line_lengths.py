import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.dissolve import cut_by_union
from clearance.operators.latest import latest_by_key
from clearance.plans import networks
from clearance.sources.layers import Layers


def _line(*points):
    from struct import pack

    return bytearray(pack("<BII", 1, 2, len(points)) + b"".join(pack("<dd", *p) for p in points))


def test_overlapping_areas_count_once_on_sloped_lines_and_grid_borders(spark):
    lines = spark.createDataFrame(
        [(1, _line((3.0, 1.0), (310.0, 97.0))), (2, _line((100.0, 0.0), (100.0, 300.0))), (3, _line((900.0, 0.0), (950.0, 1.0))), (4, None)],
        "k int, line binary",
    )
    boxes = [(0.0, 0.0, 133.3, 100.0), (71.7, -5.0, 211.1, 400.0), (71.7, -5.0, 211.1, 400.0), (200.0, 0.0, 400.0, 100.0)]
    areas = spark.createDataFrame(boxes, "a double, b double, c double, d double").select(G.rect("a", "b", "c", "d").alias("area"))
    for cell in (50.0, 100.0, 1000.0):
        got = cut_by_union(lines, areas, ["k"], "line", "area", cell).select("k", G.length("clipped").alias("m")).collect()
        assert {r.k: r.m for r in got} == pytest.approx({1: (307**2 + 96**2) ** 0.5, 2: 300.0}, abs=1e-6)


def _same(got, want):
    assert got.keys() == want.keys()
    for key, (length, count) in want.items():
        assert got[key] == (pytest.approx(length, abs=1e-4), count)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_lengths_in_zones_equal_one_cut_by_the_whole_union(spark, request, which):
    root = request.getfixturevalue(which)
    lay = Layers(spark, root)
    zones = lay.old200m.agg(G.union_all(F.collect_list("geom")).alias("z"))
    communes = lay.geo_commune.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c"))
    power = lay.reseau_aerien_ore.select(F.col("tension").alias("kind"), "geom")
    power = power.unionByName(lay.ligne_electrique.select(F.col("voltage").alias("kind"), "geom"))
    roads = latest_by_key(lay.troncon_de_route).select(F.col("cpx_classement_administratif").alias("kind"), "geom")
    for lines, job in ((power, networks.power_line_length_by_voltage), (roads, networks.road_length_in_zone_by_class)):
        cut = lines.crossJoin(zones).select("kind", G.intersection("geom", "z").alias("g")).crossJoin(communes)
        lengths = cut.select("insee", "kind", G.length(G.intersection("g", "c")).alias("m")).where("m > 0")
        want = lengths.groupBy("insee", "kind").agg(F.sum("m"), F.count("*")).collect()
        assert want
        _same({tuple(r)[:2]: tuple(r)[2:] for r in job(spark, root).collect()}, {tuple(r)[:2]: tuple(r)[2:] for r in want})
