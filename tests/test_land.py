from struct import pack, unpack

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.latest import latest_by_key
from clearance.plans import land, stretches
from clearance.sources.layers import Layers


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_zone_balance_against_whole_unions(spark, request, which):
    lay = Layers(spark, request.getfixturevalue(which))
    got = {r.id: r for r in land.building_zone_balance_from(lay.result_final, lay.parcelle_info).collect()}
    code = F.concat(F.substring("geo_parcelle", 1, 2), "codecommune")
    own = lay.parcelle_info.groupBy(code.alias("insee")).agg(G.union_all(F.collect_list("geom")).alias("own"))
    every = lay.parcelle_info.agg(G.union_all(F.collect_list("geom")).alias("every"))
    want = lay.result_final.join(own, "insee", "left").crossJoin(every).select(
        "id", G.area("geom").alias("zone"), G.intersection_area("geom", "own").alias("own"), G.intersection_area("geom", "every").alias("every")
    ).collect()
    assert len(got) == len(want) and any(r.no_parcel_m2 for r in got.values())
    assert which == "sf0001" or any(r.border_m2 for r in got.values())
    for w in want:
        zone, own, every = w.zone or 0.0, w.own or 0.0, w.every or 0.0
        r = got[w.id]
        assert (r.zone_m2, r.recorded_m2) == (pytest.approx(zone, abs=0.02), pytest.approx(own, abs=0.02))
        assert (r.border_m2, r.no_parcel_m2) == (pytest.approx(every - own, abs=0.03), pytest.approx(zone - every, abs=0.03))


def _plan(spark, rects):
    """A made-up parcel plan of rectangles (name, xmin, ymin, xmax, ymax)."""
    rows = spark.createDataFrame(rects, "geo_parcelle string, a double, b double, c double, d double")
    return rows.select("geo_parcelle", G.rect(*[F.col(c) for c in "abcd"]).alias("geom"))


def test_planted_faults_of_a_parcel_plan(spark):
    side = 700.0
    grid = [(f"p{x}{y}", x * side, y * side, (x + 1) * side, (y + 1) * side) for x in range(5) for y in range(5)]
    # missing: the middle (a gap over several cells), a corner (open), one at the border behind a narrow opening
    grid = [r for r in grid if r[0] not in ("p22", "p00", "p31")]
    grid += [("q1", 3 * side, side, 3.5 * side, 2 * side), ("q2", 3.5 * side + 0.5, side, 4 * side, 2 * side)]
    grid += [("p44", 4 * side, 4 * side, 5 * side, 5 * side), ("over", 100.0, 3 * side + 100, 150.0, 3 * side + 140)]
    grid = [r if r[0] != "p30" else ("p30", 3 * side, 0.0, 3.5 * side, side) for r in grid]
    grid.append(("p30b", 3.5 * side + 0.5, 0.0, 4 * side, side))
    rows = land.parcel_plan_faults_from(_plan(spark, grid)).collect()
    gaps = {tuple(r.parcels): r.surface_m2 for r in rows if r.kind == "gap"}
    # a corner encloses, too
    assert gaps == {("p11", "p12", "p13", "p21", "p23", "p32", "p33", "q1"): pytest.approx(side * side)}
    assert {tuple(r.parcels): r.surface_m2 for r in rows if r.kind == "overlap"} == {("over", "p03"): pytest.approx(2000.0)}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_faults_equal_one_union_of_the_plan(spark, request, which):
    parcels = Layers(spark, request.getfixturevalue(which)).parcelle_info.where(F.col("geom").isNotNull())
    parcels = parcels.where(G.is_valid("geom")).select("geo_parcelle", "geom")
    got = land.parcel_plan_faults_from(parcels).collect()
    plan = parcels.groupBy("geo_parcelle").agg(G.union_all(F.collect_list("geom")).alias("geom"))
    other = plan.select(F.col("geo_parcelle").alias("o"), F.col("geom").alias("og"))
    pairs = plan.crossJoin(other).where("geo_parcelle < o").select("geo_parcelle", "o", G.intersection_area("geom", "og").alias("a"))
    want = {(r.geo_parcelle, r.o): r.a for r in pairs.where("a > 0.01").collect()}
    found = {tuple(r.parcels): r.surface_m2 for r in got if r.kind == "overlap"}
    assert found == {k: pytest.approx(v, abs=1e-4) for k, v in want.items()}
    # gaps are the holes of the plan's union: the frame around it takes away the land outside
    whole = plan.agg(G.union_all(F.collect_list("geom")).alias("u")).withColumn("b", G.bbox("u"))
    frame = G.rect(F.col("b.xmin") - 9, F.col("b.ymin") - 9, F.col("b.xmax") + 9, F.col("b.ymax") + 9)
    free = whole.select("b", F.explode(G.polygons(G.difference(frame, "u"))).alias("g")).withColumn("e", G.bbox("g"))
    holes = free.where("e.xmin > b.xmin - 8").select(G.area("g").alias("a")).where("a > 0.01").collect()
    assert sorted(r.surface_m2 for r in got if r.kind == "gap") == pytest.approx(sorted(r.a for r in holes), abs=1e-3)


def _halves(row, ends):
    """A road cut at its middle point, or between its two points; whole where another road ends there."""
    head, n, points = row.geom[:5], int.from_bytes(row.geom[5:9], "little"), bytes(row.geom[9:])
    if n == 2:
        x, y, x2, y2 = unpack("<4d", points)
        points, n = pack("<6d", x, y, (x + x2) / 2, (y + y2) / 2, x2, y2), 3
    m = n // 2
    if points[16 * m : 16 * m + 16] in ends:
        return [row]
    parts = [(m + 1, points[: 16 * m + 16]), (n - m, points[16 * m :])]
    values = [bytearray(head) + k.to_bytes(4, "little") + part for k, part in parts]
    return [Row(**(row.asDict() | {"cleabs": row.cleabs + mark, "geom": geom})) for mark, geom in zip(("", "~"), values)]


def test_splitting_a_road_changes_no_stretch(spark, sf001):
    lay = Layers(spark, sf001)
    roads = latest_by_key(lay.troncon_de_route).where("acces_vehicule_leger = 'Libre' and geom is not null")
    rows = roads.collect()
    ends = {bytes(g) for r in rows for g in (r.geom[9:25], r.geom[-16:])}
    split = spark.createDataFrame([half for r in rows for half in _halves(r, ends)], roads.schema)
    assert split.count() > 1.5 * len(rows)

    def found(table):
        out = stretches.road_clearing_stretches_from(table, lay.old200m).collect()
        return {r.stretch_id: (r.length_m, r.surface_m2) for r in out}, sum(r.n_segments for r in out)

    (whole, n), (halves, twice) = found(roads), found(split)
    assert n >= len(whole) > 1 and twice > 1.5 * n
    assert whole.keys() == halves.keys()
    for k, (length, surface) in whole.items():
        assert halves[k] == (pytest.approx(length), pytest.approx(surface, rel=1e-6, abs=0.01))

