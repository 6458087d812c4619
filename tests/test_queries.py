import math

import duckdb
import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.latest import latest_by_key
from clearance.plans import buildings, networks, owners, reports, run_diff, zones
from clearance.sources.layers import LAYER_SCHEMAS, Layers
from clearance.sql import reference_sql


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


SPARK_QUERIES = {
    "owner_lookup": owners.owner_lookup,
    "owner_status": owners.owner_status,
    "owner_status_custom_rules": owners.owner_status_custom_rules,
    "owner_status_rule_hits": owners.owner_status_rule_hits,
    "account_name_conflicts": owners.account_name_conflicts,
    "duplicate_parcels_report": owners.duplicate_parcels_report,
    "road_clearing_depths": networks.road_clearing_depths,
    "road_changes_since": networks.road_changes_since,
    "obligation_run_diff": run_diff.obligation_run_diff,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SPARK_QUERIES))
def test_query_matches_reference_sql(spark, scale, name):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = SPARK_QUERIES[name](spark, root)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for layer in [*LAYER_SCHEMAS, "obligation_run"]:
        con.execute(f"create view {layer} as select * from read_parquet('{root}/{layer}.parquet')")
    res = con.execute(reference_sql()[name])
    cols = [c[0] for c in res.description]
    want = sorted((tuple(_norm(r[cols.index(c)]) for c in df.columns) for r in res.fetchall()), key=repr)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_building_obligations_equal_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    lay = Layers(spark, root)
    got = buildings.building_obligations(spark, root)
    rows = got.collect()
    assert len({r.id_obligation for r in rows}) == len(rows)
    assert all(r.surface_m2 > 0 for r in rows)
    # brute force: every result zone against every parcel of its commune, no grid
    r = lay.result_final.where(F.col("geom").isNotNull()).select("insee", F.col("geom").alias("rg"))
    p = lay.parcelle_info.where(F.col("geom").isNotNull()).select("geo_parcelle", "codecommune", F.col("geom").alias("pg"))
    pairs = r.crossJoin(p).where(
        (F.substring("insee", 3, 3) == F.col("codecommune")) & (F.substring("insee", 1, 2) == F.substring("geo_parcelle", 1, 2))
    ).select("insee", "geo_parcelle", G.area(G.intersection_polygonal("rg", "pg")).alias("a")).where("a > 0")
    want = sorted((x.insee, x.geo_parcelle, round(x.a, 6)) for x in pairs.collect())
    assert sorted((x.insee, x.geo_parcelle, round(x.surface_m2, 6)) for x in rows) == want


def test_building_status_and_situation(spark, sf0001):
    rows = buildings.building_obligations(spark, sf0001).collect()
    assert {r.obl_statut for r in rows} <= {"Communal", "EPCI", "Departemental", "Etat", "Prive", "Autre public"}
    assert {r.situation for r in rows} <= {"dans la zone U", "en dehors de la zone U", "chevauchant une zone U"}
    assert all(r.obl_adresse is None and r.id_bati is None for r in rows)


def test_parcel_exposure_against_single_union(spark, sf0001):
    lay = Layers(spark, sf0001)
    z = lay.old200m.where(F.col("geom").isNotNull()).agg(G.union_all(F.collect_list("geom")).alias("z"))
    p = lay.parcelle_info.where(F.col("geom").isNotNull()).distinct()
    want = p.crossJoin(z).select("geo_parcelle", G.intersection_area("geom", "z").alias("a")).where("a > 0")
    want = sorted((r.geo_parcelle, round(r.a, 4)) for r in want.collect())
    got = zones.parcel_zone_exposure(spark, sf0001).collect()
    assert sorted((r.geo_parcelle, round(r.zone_m2, 4)) for r in got) == want


def test_heat_grid_preserves_totals(spark, sf0001):
    grid = reports.obligation_heat_grid(spark, sf0001, cell=300.0).groupBy("kind").agg(F.sum("area_m2").alias("g"))
    totals = reports.obligation_area_by_commune(spark, sf0001).groupBy("kind").agg(F.sum("surface_m2").alias("t"))
    for r in grid.join(totals, "kind").collect():
        assert r.g == pytest.approx(r.t, rel=1e-6)


def test_power_lines_unified_rules(spark, sf001):
    rows = networks.power_lines_unified(spark, sf001).collect()
    assert len({r.id_ligne_elec for r in rows}) == len(rows)
    for r in rows:
        if r.voltage_kv is None:
            assert r.source == "ore"
        if r.id_gest == 17:
            assert r.deb_m == 2
        else:
            assert r.deb_m == (40 if r.voltage_kv == "400 kV" else 20)
        if r.geom is None:
            assert r.id_zonage is None


def test_quantiles_within_rank_tolerance(spark, sf001):
    q = {r.insee: r for r in reports.approx_obligation_area_quantiles(spark, sf001).collect()}
    b = buildings.building_obligations(spark, sf001).select("insee", "surface_m2").collect()
    by = {}
    for r in b:
        by.setdefault(r.insee, []).append(r.surface_m2)
    for insee, vals in by.items():
        vals.sort()
        n = len(vals)
        for qq, got in ((0.5, q[insee].p50), (0.9, q[insee].p90), (0.99, q[insee].p99)):
            rank = math.ceil(qq * n)
            tol = max(1, int(0.01 * n))
            assert any(vals[k - 1] == got for k in range(max(1, rank - tol), min(n, rank + tol) + 1))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_overlapping_obligations_equal_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    b = buildings.building_obligations(spark, root).where(F.col("obl_comptcom").isNotNull())
    u = b.groupBy("geo_parcelle", "obl_comptcom").agg(G.union_all(F.collect_list("geom")).alias("u"))
    # brute force: every pair of accounts on each parcel, no grid
    a = u.select("geo_parcelle", F.col("obl_comptcom").alias("x"), F.col("u").alias("ux"))
    c = u.select(F.col("geo_parcelle").alias("p2"), F.col("obl_comptcom").alias("y"), F.col("u").alias("uy"))
    pairs = a.join(c, (F.col("geo_parcelle") == F.col("p2")) & (F.col("x") < F.col("y")))
    pairs = pairs.select("geo_parcelle", "x", "y", G.intersection_area("ux", "uy").alias("m")).where("m > 0")
    want = sorted((r.geo_parcelle, r.x, r.y, round(r.m, 6)) for r in pairs.collect())
    got = reports.overlapping_obligations(spark, root).collect()
    assert sorted((r.geo_parcelle, r.account_a, r.account_b, round(r.overlap_m2, 6)) for r in got) == want
    assert want or which == "odd"


def test_obligation_table_replaces_only_computed_communes(spark, sf0001, tmp_path):
    from clearance.operators.writes import write_partitioned

    out = str(tmp_path / "run")
    first = buildings.building_obligations(spark, sf0001, out)
    n = first.count()
    # a commune code that no layer holds, standing for a partition written by an earlier run
    other = first.limit(1).withColumn("insee", F.lit("99999"))
    write_partitioned(other, f"{out}/building_obligations")
    again = buildings.building_obligations(spark, sf0001, out).collect()
    assert len(again) == n + 1
    assert sum(r.insee == "99999" for r in again) == 1
    assert len({r.id_obligation for r in again if r.insee != "99999"}) == n


def test_held_road_table_upsert_is_idempotent(spark, sf0001, tmp_path):
    held = str(tmp_path / "held")
    first = sorted(networks.latest_road_segments(spark, sf0001, held).collect())
    second = sorted(networks.latest_road_segments(spark, sf0001, held).collect())
    assert first == second
    assert len({r.cleabs for r in first}) == len(first)


def test_held_roads_after_a_moved_segment_equal_the_newest_of_all_rows(spark, sf001, tmp_path):
    roads = Layers(spark, sf001).troncon_de_route
    held = str(tmp_path / "held")
    networks.merge_into_held(spark, held, roads)
    # a made-up delivery: one segment moved onto the shape of another, dated later, and a late row of a third
    a, b, c = roads.where(F.col("geom").isNotNull()).select("cleabs", "geom").dropDuplicates(["cleabs"]).orderBy("cleabs").take(3)
    moved = roads.where(F.col("cleabs") == a.cleabs).limit(1).withColumn("geom", F.lit(bytearray(b.geom))) \
        .withColumn("date_modification", F.to_timestamp(F.lit("2030-01-01 00:00:00")))
    late = roads.where(F.col("cleabs") == c.cleabs).limit(1).withColumn("date_modification", F.to_timestamp(F.lit("2001-01-01 00:00:00")))
    got = networks.merge_into_held(spark, held, moved.unionByName(late))
    want = latest_by_key(roads.unionByName(moved)).select(*roads.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_notice_list_writes_one_file_per_commune(spark, sf0001, tmp_path):
    import glob
    import os

    out = str(tmp_path / "notices")
    rows = reports.obligee_notice_list(spark, sf0001, out).collect()
    communes = {r.insee for r in rows}
    folders = glob.glob(os.path.join(out, "notice_files", "v=0", "insee=*"))
    assert {os.path.basename(f)[len("insee="):] for f in folders} == communes
    for f in folders:
        files = glob.glob(os.path.join(f, "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            header = fh.readline().strip().split(",")
        assert header == ["obl_comptcom", "obl_nom", "obl_statut", "obl_adresse", "n_parcels", "surface_m2",
                          "situations"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_communes_to_refresh_equal_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    lay = Layers(spark, root)
    roads = lay.troncon_de_route
    since = "2026-01-01 00:00:00"
    changed = {r.cleabs for r in roads.where(F.col("date_modification") > F.to_timestamp(F.lit(since))).collect()}
    # brute force: every commune against every version of every changed segment, no grid
    versions = roads.where(F.col("cleabs").isin(sorted(changed))).select("cleabs", F.col("geom").alias("r"))
    pairs = lay.geo_commune.crossJoin(versions).where(G.intersects("geom", "r"))
    want = {r.geo_commune: r.n for r in pairs.groupBy("geo_commune").agg(F.countDistinct("cleabs").alias("n")).collect()}
    got = {r.insee: r.n_segments for r in networks.communes_to_refresh(spark, root, since).collect()}
    assert got == want and want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_owners_are_exact(spark, request, which):
    root = request.getfixturevalue(which)
    p = Layers(spark, root).parcelle_info
    exact = {r.insee: r.n for r in p.groupBy(F.concat(F.substring("geo_parcelle", 1, 2), F.col("codecommune")).alias("insee"))
             .agg(F.countDistinct("comptecommunal").alias("n")).collect()}
    got = {r.insee: r.approx_accounts for r in owners.approx_distinct_owners_by_commune(spark, root).collect()}
    assert got == exact


def test_obligations_across_communes_are_listed_once(spark, odd):
    from clearance.plans.maintenance import cross_commune_dedupe

    rows = cross_commune_dedupe(spark, odd).select("kind", "feature", "geo_parcelle", "n_communes", "surface_m2").collect()
    keys = [(r.kind, r.feature, r.geo_parcelle) for r in rows]
    assert rows and len(keys) == len(set(keys))
    assert all(r.n_communes >= 1 and r.surface_m2 >= 0 for r in rows)
