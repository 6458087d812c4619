import math
import random

import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.numbering import numbered
from clearance.plans import networks, register, reports, run_diff
from clearance.sources.layers import Layers

KINDS = register.KINDS


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def found(spark, request):
    """The obligations of a data folder, computed once, and its layers."""
    lay = register.CurrentLayers(spark, request.getfixturevalue(request.param))
    return register.current_obligations(lay).cache(), lay


def test_footprint_equals_one_overlay_per_commune(found):
    obligations, lay = found
    got = {r.insee: r for r in register.commune_clearing_footprint_from(obligations, lay.geo_commune).collect()}
    every = obligations.agg(*[G.union_all(F.collect_list(F.when(F.col("kind") == k, F.col("geom")))).alias(k) for k in KINDS])
    inside = lay.geo_commune.crossJoin(every).select("geo_commune", "geom", *[G.intersection("geom", k).alias(k) for k in KINDS])
    pairs = F.array(*[G.intersection(a, b) for a, b in (KINDS[:2], KINDS[1:], KINDS[::2])])
    areas = {f"{k}_m2": G.area(k) for k in KINDS}
    areas |= {"total_m2": G.area(G.union_all(F.array(*KINDS))), "shared_m2": G.area(G.union_all(pairs))}
    want = inside.select("geo_commune", G.area("geom").alias("c"), *[F.coalesce(a, F.lit(0.0)).alias(n) for n, a in areas.items()]).collect()
    assert len(got) == len(want) and any(w.shared_m2 > 0 for w in want)
    for w in want:
        for name in areas:
            assert got[w.geo_commune][name] == pytest.approx(w[name], abs=0.05)
        assert w.shared_m2 <= w.total_m2 <= w.c + 0.01


def test_register_equals_unions_per_party(found):
    obligations, _ = found
    keys = ["geo_parcelle", "kind", "party"]
    want = obligations.groupBy(*keys).agg(G.area(G.union_all(F.collect_list("geom"))).alias("a")).where("a > 0.01")
    got = register.parcel_obligation_register_from(obligations).collect()
    found = {(r.geo_parcelle, r.kind, r.party): r for r in got}
    assert len(found) == len(got)
    want = {(r.geo_parcelle, r.kind, r.party): r.a for r in want.collect()}
    # an area at the limit may fall on either side of it
    for key in want.keys() ^ found.keys():
        assert want.get(key, 0.01) == pytest.approx(0.01, abs=1e-6)
    for key, area in want.items():
        if key in found:
            assert found[key].surface_m2 == pytest.approx(area, abs=0.001)
    assert {r.statut for r in got if r.kind != "building"} == {None}


def test_positions_run_without_gaps_however_rows_are_dealt(spark):
    rng = random.Random(6)
    rows = [(None if i % 5 == 0 else "big" if i % 3 else f"g{i % 7}", rng.randrange(90), f"é{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int, name string")
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2].encode()))):
            want[r] = i + 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for parts in (1, 7):
            got = numbered(df.repartition(parts), ["g"], ["k"])
            assert {(r.g, r.k, r.name): r.position for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_notice_batches_number_the_notice_list(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    rows = reports.owner_notice_batches(spark, root, str(tmp_path)).collect()
    listed = reports.obligee_notice_list_from(Layers(spark, root)).collect()
    assert sorted((r.insee, r.obl_comptcom, r.obl_adresse, r.n_parcels) for r in rows if r.obl_adresse) == \
        sorted((r.insee, r.obl_comptcom, r.obl_adresse, r.n_parcels) for r in listed if r.obl_adresse)
    assert len(rows) == len(listed)
    posts = {r.ID_ADR: r for r in Layers(spark, root).adresse.collect()}
    communes = {(a.INSEE_COM, a.NOM_COM) for a in posts.values()}
    batches = {}
    for r in rows:
        assert (r.post_insee is None) == (r.obl_adresse is None)
        if r.post_insee:
            assert (r.post_insee, r.post_commune) in communes and f" {r.post_insee} {r.post_commune}" in r.obl_adresse
        batches.setdefault(r.post_insee, []).append(r)
    printed = spark.read.option("header", True).csv(f"{tmp_path}/notice_batches")
    for post, batch in batches.items():
        batch.sort(key=lambda r: r.position)
        assert [r.position for r in batch] == list(range(1, len(batch) + 1))
        keys = [(r.obl_comptcom.encode(), r.insee.encode()) for r in batch]
        assert keys == sorted(keys)
    files = printed.select(F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), F.col("position").cast("int"), F.col("post_insee"))
    by_file = {}
    for r in sorted(files.collect(), key=lambda r: (r.f, r.i)):
        by_file.setdefault(r.f.rsplit("/", 1)[0], []).append(r.position)
    assert sorted(map(len, by_file.values())) == sorted(map(len, batches.values()))
    assert all(p == sorted(p) for p in by_file.values())


def test_swapped_runs_swap_the_difference(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/obligation_run.parquet")
    there = {(r.insee, r.kind): r for r in run_diff.obligation_run_diff_from(rows).collect()}
    back = run_diff.obligation_run_diff_from(rows, run_diff.RERUN, run_diff.PUBLISHED).collect()
    assert len(there) == len(back) and any(r.changed_rows for r in back)
    for r in back:
        t = there[r.insee, r.kind]
        assert (r.added_rows, r.removed_rows) == (t.removed_rows, t.added_rows)
        assert math.isclose(r.added_m2, t.removed_m2) and math.isclose(r.changed_m2, -t.changed_m2, abs_tol=1e-9)


def test_road_managers_by_custom_rules(spark, sf001, tmp_path):
    def labels(df):
        return {r.nom_gest: r.statut for r in df.collect()}

    built_in = labels(networks.road_managers(spark, sf001))
    assert labels(networks.road_managers_custom_rules(spark, sf001)) == built_in
    table = [(2, "Var%", "later"), (1, "%_%", "literal"), (1, "V%", "first"), (1, "Va%", "tie"), (0, "NR", None)]
    got = labels(networks.road_managers_custom_rules(spark, sf001, table, "other"))
    assert got.keys() == built_in.keys()
    for name, label in got.items():
        assert label == (None if name == "NR" else "first" if name and name.startswith("V") else "other")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_road_network_holds_open_roads_only(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    rows = networks.roads_unified(spark, root, str(tmp_path)).collect()
    tags = networks.tag_by_geometry(Layers(spark, root).troncon_de_route, Layers(spark, root).old200m, "intersects")
    rule = (F.col("acces_vehicule_leger") == "Libre") | ((F.col("acces_vehicule_leger") == "A préage") & F.col("id_zonage").isNotNull())
    want = tags.where(rule).collect()
    assert sorted((r.cleabs, r.id_zonage or -1, r.cpx_gestionnaire) for r in rows) == \
        sorted((r.cleabs, r.id_zonage or -1, r.cpx_gestionnaire or "prive") for r in want)
    assert len({r.id_troncon for r in rows}) == len(rows)
    ids = {}
    for r in rows:
        if r.id_gest:
            assert ids.setdefault(r.id_gest, r.cpx_gestionnaire) == r.cpx_gestionnaire
    assert len(set(ids.values())) == len(ids)
