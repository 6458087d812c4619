"""Jobs over the layers compared with plain versions: cross joins without a grid, whole unions, and loops over rows."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.latest import latest_by_key
from clearance.plans import forests, maintenance, networks, owners, reports, zones
from clearance.sources.layers import Layers


def _close(got, want, tolerance=0.05):
    """Rows equal as multisets, with floats that may differ by rounding."""

    def key(row):
        return tuple("" if isinstance(v, float) else repr(v) for v in row), tuple(v for v in row if isinstance(v, float))

    got, want = (sorted((tuple(r) for r in rows), key=key) for rows in (got, want))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert [pytest.approx(v, abs=tolerance, rel=1e-6) if isinstance(v, float) else v for v in w] == list(g)


def _groups(nodes, pairs):
    """Smallest member of each node's connected component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data(spark, request):
    root = request.getfixturevalue(request.param)
    return spark, root, Layers(spark, root)


def _touching(df, key):
    """Pairs of a table's rows whose shapes touch."""
    other = df.select(F.col(key).alias("o"), F.col("geom").alias("og"))
    return [(r[0], r[1]) for r in df.select(key, "geom").crossJoin(other).where(F.col(key) < F.col("o")).where(G.intersects("geom", "og")).select(key, "o").collect()]


def test_owner_holdings_and_blocks(data):
    spark, root, lay = data
    p = lay.parcelle_info.where(F.col("comptecommunal").isNotNull()).select("*", G.area("geom").alias("a")).collect()
    held = defaultdict(dict)
    for r in p:
        held[r.comptecommunal][r.geo_parcelle] = max(r.a or 0.0, held[r.comptecommunal].get(r.geo_parcelle, 0.0))
    places = defaultdict(set)
    for r in p:
        places[r.comptecommunal].add(r.geo_parcelle[:2] + r.codecommune)
    want = [(a, len(h), float(sum(h.values())), len(places[a]), len({x[:2] for x in places[a]})) for a, h in held.items()]
    _close(owners.owner_parcel_portfolio(spark, root).collect(), want)

    shapes = lay.parcelle_info.where(F.col("comptecommunal").isNotNull() & F.col("geom").isNotNull())
    one = shapes.select("comptecommunal", "geo_parcelle", "geom")
    two = shapes.select(F.col("comptecommunal").alias("oc"), F.col("geo_parcelle").alias("op"), F.col("geom").alias("og"))
    pairs = one.join(two, (F.col("comptecommunal") == F.col("oc")) & (F.col("geo_parcelle") < F.col("op"))).where(G.intersects("geom", "og"))
    edges = [((r.comptecommunal, r.geo_parcelle), (r.oc, r.op)) for r in pairs.collect()]
    found = _groups({(r.comptecommunal, r.geo_parcelle) for r in one.collect()}, edges)
    sizes = defaultdict(int)
    for block in found.values():
        sizes[block] += 1
    want = [(*node, block[1], sizes[block]) for node, block in found.items()]
    _close(owners.owner_contiguous_blocks(spark, root).collect(), want)


def test_zones_and_their_parcels(data):
    spark, root, lay = data
    p = lay.parcelle_info.select("geo_parcelle", "comptecommunal", F.col("geom").alias("pg"))
    hits = lay.old200m.crossJoin(p).select("fid", "geo_parcelle", "comptecommunal", G.intersection_area("geom", "pg").alias("a")).where("a > 0").collect()
    zone = defaultdict(lambda: (defaultdict(float), set()))
    for r in hits:
        parcels, accounts = zone[r.fid]
        parcels[r.geo_parcelle] = max(parcels[r.geo_parcelle], r.a)
        accounts |= {r.comptecommunal} - {None}
    _close(zones.zone_owner_counts(spark, root).collect(), [(f, len(x), len(y), sum(x.values())) for f, (x, y) in zone.items()])

    fids = [r.fid for r in lay.old200m.collect()]
    groups = _groups(fids, _touching(lay.old200m, "fid"))
    members = defaultdict(list)
    for f, g in groups.items():
        members[g].append(f)
    areas = {g: lay.old200m.where(F.col("fid").isin(m)).agg(G.area(G.union_all(F.collect_list("geom")))).first()[0] for g, m in members.items()}
    _close(zones.zone_components(spark, root).collect(), [(f, g, len(members[g]), areas[g]) for f, g in groups.items()], 1.0)


def test_planning_situation_of_parcels(data):
    spark, root, lay = data
    whole = lay.zonage_global.agg(G.union_all(F.collect_list("geom")).alias("u"))
    p = lay.parcelle_info.where(F.col("geom").isNotNull()).distinct().crossJoin(whole)
    told = F.when(G.within("geom", "u"), "dans la zone U").when(G.disjoint("geom", "u"), "en dehors de la zone U").otherwise("chevauchant une zone U")
    got = zones.parcel_urban_situation(spark, root).collect()
    want = p.select("geo_parcelle", "codecommune", told.alias("s")).collect()
    assert len(got) == len(want)
    # a parcel whose border follows a zone's may fall on either side of rounding
    assert len(set(map(tuple, got)) ^ set(map(tuple, want))) <= 0.01 * len(want)


def test_audit_sample_draws_from_exposed_parcels(data):
    spark, root, _ = data
    exposed = {(r.geo_parcelle[:2] + r.codecommune, r.geo_parcelle) for r in zones.parcel_zone_exposure(spark, root).collect()}
    drawn = defaultdict(set)
    for r in zones.field_audit_sample(spark, root, k=5).collect():
        drawn[r.insee].add((r.insee, r.geo_parcelle))
    per = defaultdict(set)
    for insee, parcel in exposed:
        per[insee].add((insee, parcel))
    assert drawn.keys() == per.keys()
    assert all(drawn[c] <= per[c] and len(drawn[c]) == min(5, len(per[c])) for c in per)
    again = zones.field_audit_sample(spark, root, k=5).collect()
    assert {(r.insee, r.geo_parcelle) for r in again} == set().union(*drawn.values())


def test_network_tags(data):
    spark, root, lay = data
    roads = {}
    for r in lay.troncon_de_route.select("geom").distinct().where(F.col("geom").isNotNull()).crossJoin(
        lay.old200m.select("fid", F.col("geom").alias("zg"))
    ).where(G.intersects("geom", "zg")).select("geom", "fid").collect():
        roads.setdefault(bytes(r.geom), []).append(r.fid)
    rows = lay.troncon_de_route.collect()
    found = [roads.get(bytes(r.geom or b""), []) for r in rows]
    _close(networks.road_zone_tags(spark, root).collect(), [(r.cleabs, r.date_modification, min(f, default=None), len(f)) for r, f in zip(rows, found)])
    _close(
        networks.open_roads_in_zone(spark, root).collect(),
        [(r.cleabs, bool(f), r.acces_vehicule_leger == "Libre" or r.acces_vehicule_leger == "A préage" and bool(f),
          r.acces_vehicule_leger in ("Libre", "A péage", "A préage") and bool(f)) for r, f in zip(rows, found)],
    )
    rails = networks.railways_unified(spark, root).collect()
    widths = {"Etroite": (1, 18), "Normale": (1, 15)}
    want = []
    for r in lay.troncon_de_voie_ferree.collect():
        width, manager = widths.get(r.largeur, (None, None))
        depth = None if width is None or r.nombre_de_voies is None else width * r.nombre_de_voies + 7
        want.append((r.cleabs, width, r.nombre_de_voies, depth, manager))
    _close([(r.id_bdtopo, r.larg_m, r.nb_voies, r.deb_m, r.id_gest) for r in rails], want)
    assert len({r.id_vf for r in rails}) == len(rails)


def test_power_lines_within_zones_and_current_segments(data):
    spark, root, lay = data
    lines = networks.power_lines_from(lay.reseau_aerien_ore, lay.ligne_electrique, lay.old200m).select("id_ligne_elec", "id_gest", "geom").cache()
    inside = lines.crossJoin(lay.old200m.select(F.col("geom").alias("zg"))).where(G.within("geom", "zg")).select("id_ligne_elec").distinct()
    touch = lines.join(inside, "id_ligne_elec").crossJoin(lay.geo_commune.select("geo_commune", F.col("geom").alias("cg"))).where(G.intersects("cg", "geom"))
    want = touch.groupBy("geo_commune", "id_gest").agg(F.count("*"), F.sum(G.length("geom"))).collect()
    _close(networks.power_lines_within_zones(spark, root).collect(), want)

    newest = {}
    for r in lay.troncon_de_voie_ferree.collect():
        newest[r.cleabs] = max(r.date_modification, newest.get(r.cleabs, r.date_modification))
    got = networks.latest_rail_segments(spark, root).collect()
    assert len(got) == len(newest) and {r.cleabs: r.date_modification for r in got} == newest


def test_road_parts(data):
    spark, root, lay = data
    roads = latest_by_key(lay.troncon_de_route).where(F.col("geom").isNotNull()).select("cleabs", "geom", G.length("geom").alias("l")).cache()
    lengths = {r.cleabs: r.l for r in roads.collect()}
    groups = _groups(lengths, _touching(roads, "cleabs"))
    members = defaultdict(list)
    for r, g in groups.items():
        members[g].append(lengths[r])
    want = [(r, g, len(members[g]), sum(members[g])) for r, g in groups.items()]
    _close(networks.road_network_components(spark, root).collect(), want)


def test_forests_of_communes(data):
    spark, root, lay = data
    near = lay.bd_foret.crossJoin(lay.old200m.select(F.col("geom").alias("zg"))).where(G.intersects("geom", "zg")).select("id").distinct()
    pairs = lay.bd_foret.join(near, "id").crossJoin(lay.geo_commune.select("geo_commune", F.col("geom").alias("cg"))).where(G.intersects("geom", "cg"))
    want = pairs.groupBy("geo_commune").agg(
        F.count("*").alias("n"), G.area(G.union_all(F.collect_list("geom"))).alias("a"),
        G.area(G.union_all(F.collect_list(G.buffer("geom", 20.0)))).alias("b"),
    ).collect()
    _close(forests.commune_forest_dissolve(spark, root).drop("geom").collect(), [(r.geo_commune, r.n, r.a) for r in want])
    _close(forests.forest_buffer_dissolve(spark, root).drop("geom").collect(), [(r.geo_commune, r.b) for r in want])

    shapes = lay.bd_foret.where(F.col("geom").isNotNull())
    groups = _groups([r.id for r in shapes.collect()], _touching(shapes, "id"))
    named = spark.createDataFrame(list(groups.items()), "id string, g string")
    areas = {r.g: (r.n, r.a) for r in shapes.join(named, "id").groupBy("g").agg(F.count("*").alias("n"), G.area(G.union_all(F.collect_list("geom"))).alias("a")).collect()}
    _close(forests.forest_massifs(spark, root).collect(), [(i, g, *areas[g]) for i, g in groups.items()], 0.5)


def test_reports_over_building_obligations(data):
    spark, root, lay = data
    rows = reports._buildings(lay).collect()

    def totals(keys, values, where=lambda r: True):
        groups = defaultdict(list)
        for r in filter(where, rows):
            groups[keys(r)].append(r)
        return [(*k, *values(g)) for k, g in groups.items()]

    def area(g):
        return sum(r.surface_m2 for r in g)

    _close(reports.obligation_area_by_status(spark, root).collect(),
           totals(lambda r: (r.insee, r.obl_statut), lambda g: (len(g), len({r.obl_comptcom for r in g} - {None}), area(g))))
    _close(reports.urban_situation_summary(spark, root).collect(), totals(lambda r: (r.insee, r.situation), lambda g: (len(g), area(g))))
    known = totals(
        lambda r: (r.obl_comptcom,),
        lambda g: (g[0].obl_nom, g[0].obl_statut, len(g), len({r.geo_parcelle for r in g}), len({r.insee for r in g}), area(g),
                   float(sum(r.surface_m2 for r in g if r.comptcom_prop == r.obl_comptcom))),
        lambda r: r.obl_comptcom is not None,
    )
    _close(reports.owner_obligation_totals(spark, root).collect(), known)
    _close(reports.off_parcel_obligations(spark, root).collect(),
           totals(lambda r: (r.insee, r.obl_comptcom, r.comptcom_prop), lambda g: (len({r.geo_parcelle for r in g}), area(g)),
                  lambda r: r.obl_comptcom != r.comptcom_prop))
    per = defaultdict(list)
    for department, account, name, owed in totals(lambda r: (r.insee[:2], r.obl_comptcom), lambda g: (g[0].obl_nom, area(g)), lambda r: r.obl_comptcom is not None):
        per[department].append((-owed, account, name))
    want = [(d, i + 1, a, n, -m) for d, found in per.items() for i, (m, a, n) in enumerate(sorted(found)[:4])]
    _close(reports.top_obliged_owners(spark, root, k=4).collect(), want)


def test_area_outside_zones(data):
    spark, root, lay = data
    whole = lay.old200m.agg(G.union_all(F.collect_list("geom")).alias("u"))
    b = reports._buildings(lay).crossJoin(whole).select(
        "insee", "surface_m2", G.intersection_area("geom", "u").alias("i"), G.intersects("geom", "u").alias("t")
    )
    want = b.groupBy("insee").agg(F.count("*"), F.sum("surface_m2"), F.sum(F.greatest(F.lit(0.0), F.col("surface_m2") - F.col("i"))), F.count_if(~F.col("t")))
    _close(reports.building_obligations_outside_zones(spark, root).collect(), want.collect(), 0.5)


def test_repaired_shapes(data):
    spark, root, lay = data
    got = maintenance.geometry_repair(spark, root).collect()
    bad = lay.parcelle_info.where(F.col("geom").isNotNull() & ~G.is_valid("geom")).count() + lay.old200m.where(~G.is_valid("geom")).count()
    assert len(got) == bad and all(r.valid_after for r in got)
