"""Network layers: unified power lines and railways, road rules, zone tags, current road versions, components."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.functions import rules
from clearance.operators.dissolve import cut_by_union
from clearance.operators.keys import with_serial
from clearance.operators.latest import latest_by_key, upsert_latest
from clearance.operators.spatial import spatial_join
from clearance.plans.zones import components_with_area
from clearance.sources.layers import SRID, Layers

NETWORK_CELL = 500.0


def tag_by_geometry(df: DataFrame, zones: DataFrame, predicate: str, out: str = "id_zonage",
                    count_out: str | None = None, geom: str = "geom", cell: float = NETWORK_CELL) -> DataFrame:
    """``df`` with the smallest ``fid`` of the zones matching each row's geometry (and optionally their count).

    The tag depends on the geometry alone, so it is computed once per distinct geometry; repeated deliveries of a
    segment cost nothing extra. Shapes are told apart and matched by a digest. Null geometry gets a null tag (count 0).
    """
    keyed = df.withColumn("_digest", F.unhex(F.md5(geom)))
    shapes = keyed.where(F.col(geom).isNotNull()).groupBy("_digest").agg(F.first(geom).alias("_g"))
    z = zones.where(F.col("geom").isNotNull()).select("fid", F.col("geom").alias("_zg"))
    pairs = spatial_join(shapes, z, cell=cell, left_geom="_g", right_geom="_zg", predicate=predicate,
                         large=["_zg"])
    aggs = [F.min("fid").alias(out)]
    if count_out:
        aggs.append(F.count(F.lit(1)).alias(count_out))
    res = keyed.join(pairs.groupBy("_digest").agg(*aggs), "_digest", "left").drop("_digest")
    if count_out:
        res = res.withColumn(count_out, F.coalesce(F.col(count_out), F.lit(0)).cast("long"))
    return res


def power_lines_from(ore: DataFrame, high: DataFrame, zones: DataFrame) -> DataFrame:
    """One table of overhead lines: distribution (BT/HTA) and high voltage, with manager, depth, source, zone tag."""
    null_s = F.lit(None).cast("string")
    dist = ore.select(
        F.col("id").alias("id_source"), null_s.alias("voltage_kv"), null_s.alias("fonctionnement"),
        F.lit(rules.DISTRIBUTION_MANAGER).alias("id_gest"), F.lit(rules.DISTRIBUTION_DEPTH).alias("deb_m"), "geom",
    )
    trans = high.select(
        F.col("cleabs").alias("id_source"), F.col("voltage").alias("voltage_kv"),
        F.col("etat_de_l_objet").alias("fonctionnement"), F.lit(rules.TRANSMISSION_MANAGER).alias("id_gest"),
        rules.transmission_depth(F.col("voltage")).alias("deb_m"), "geom",
    )
    # numbered on the scan, where the order of rows is fixed: later steps group by these ids
    lines = with_serial(dist.unionByName(trans), "id_ligne_elec").withColumn("geom", G.force_2d("geom"))
    lines = lines.withColumn("source", F.when(F.col("voltage_kv").isNull(), F.lit("ore")).otherwise(F.lit("bd_topo")))
    lines = tag_by_geometry(lines, zones, "within")
    return lines.select(
        "id_ligne_elec", "id_source", "voltage_kv", "fonctionnement", "source",
        F.col("deb_m").cast("int").alias("deb_m"), F.col("geom").alias("geom", metadata={"srid": SRID}),
        F.col("id_zonage").cast("long").alias("id_zonage"), F.col("id_gest").cast("int").alias("id_gest"),
    )


def power_lines_unified(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the unified power line table (2-D geometry, SRID metadata) as the next snapshot of
    ``out_root/ligne_electrique`` and return it; without ``out_root`` under the session's checkpoint folder."""
    from clearance.operators.writes import publish_table
    from clearance.session import scratch_path

    lay = Layers(spark, root)
    out_root = (out_root or scratch_path(spark, "power-lines")).rstrip("/")
    lines = power_lines_from(lay.reseau_aerien_ore, lay.ligne_electrique, lay.old200m)
    return publish_table(lines, f"{out_root}/ligne_electrique").withMetadata("geom", {"srid": SRID})


def railways_from(rails: DataFrame, zones: DataFrame) -> DataFrame:
    """Railway network table: gauge width, tracks, manager, clearing depth and zone tag, one row per delivered row."""
    r = with_serial(rails, "id_vf").select(
        "id_vf", F.col("cleabs").alias("id_bdtopo"), rules.rail_width(F.col("largeur")).alias("larg_m"),
        F.col("nombre_de_voies").cast("int").alias("nb_voies"), rules.rail_manager(F.col("largeur")).alias("id_gest"),
        "geom",
    )
    r = r.withColumn("deb_m", (F.col("larg_m") * F.col("nb_voies") + F.lit(rules.RAIL_EXTRA_DEPTH)).cast("int"))
    r = tag_by_geometry(r, zones, "intersects")
    return r.select(
        "id_vf", "id_bdtopo", "larg_m", "nb_voies", "deb_m", F.lit(None).cast("string").alias("source"), "geom",
        "id_gest", F.col("id_zonage").cast("long").alias("id_zonage"),
    )


def railways_unified(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return railways_from(lay.troncon_de_voie_ferree, lay.old200m)


def road_rules(roads: DataFrame) -> DataFrame:
    """Road clearing depth, lanes, width and buffer radius by the road rules (columns added to ``roads``)."""
    r = roads.withColumn("deb_m", rules.road_depth(F.col("cpx_classement_administratif")))
    r = r.withColumn("lanes", rules.floor_at_one(F.col("nombre_de_voies")))
    r = r.withColumn("width", rules.road_width(F.col("largeur_de_chaussee")))
    return r.withColumn("radius_m", rules.road_radius(F.col("deb_m"), F.col("width"), F.col("lanes")))


def road_clearing_depths(spark: SparkSession, root: str) -> DataFrame:
    r = road_rules(Layers(spark, root).troncon_de_route)
    return r.select(
        "cleabs", "date_modification", "deb_m", "lanes", "width", "radius_m",
        F.coalesce(F.col("cpx_gestionnaire"), F.lit("prive")).alias("gestionnaire"),
    )


def road_managers_from(roads: DataFrame, status: Column | None = None) -> DataFrame:
    """Distinct manager names with an id and a label, by default that of the built-in list; ``status`` may refer to
    the name as ``nom_gest``."""
    names = roads.select(F.col("cpx_gestionnaire").alias("nom_gest")).distinct()
    label = rules.road_manager_status(F.col("nom_gest")) if status is None else status
    out = names.select("nom_gest", label.alias("statut"), F.lit(None).cast("string").alias("adresse"))
    return with_serial(out, "id_gest").select("id_gest", "nom_gest", "statut", "adresse")


def road_managers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct road managers (a missing name is one manager) with a surrogate id and a status label, written as the
    next snapshot of the manager table ``out_root/gestionnaire`` and returned from it (without ``out_root`` under
    the session's checkpoint folder)."""
    from clearance.operators.writes import publish_table
    from clearance.session import scratch_path

    out_root = (out_root or scratch_path(spark, "road-managers")).rstrip("/")
    return publish_table(road_managers_from(Layers(spark, root).troncon_de_route), f"{out_root}/gestionnaire")


def road_managers_custom_rules(
    spark: SparkSession, root: str, rule_table: Sequence[tuple[int, str, str | None]] | None = None,
    default: str | None = rules.MANAGER_STATUS_DEFAULT, out_root: str | None = None,
) -> DataFrame:
    """The road managers labelled by a rule table of (priority, pattern, label); the built-in list when none is given.

    '%' in a pattern stands for any text. Of several matching rules the one of smallest priority decides, ties go to
    the earlier one. A label may be null; names that match nothing, and the missing name, get ``default``. The table is
    written and returned as by ``road_managers``.
    """
    from clearance.operators.writes import publish_table
    from clearance.session import scratch_path

    table = rules.default_manager_rules() if rule_table is None else list(rule_table)
    label = rules.classify(F.col("nom_gest"), table, default).cast("string")
    out_root = (out_root or scratch_path(spark, "road-managers")).rstrip("/")
    return publish_table(road_managers_from(Layers(spark, root).troncon_de_route, label), f"{out_root}/gestionnaire")


def road_network_from(roads: DataFrame, managers: DataFrame, zones: DataFrame) -> DataFrame:
    """Network table of open roads: road rules, manager id by exact name ('prive' when missing), zone tag.

    A road is open when its access is free, or limited to toll payers (as the model spells it) and it lies in a zone.
    """
    r = road_rules(with_serial(roads, "id_troncon"))
    ids = managers.select(F.col("nom_gest").alias("cpx_gestionnaire"), F.col("id_gest").cast("string").alias("id_gest"))
    # a road without a manager matches none, not even one that is named 'prive'
    r = r.join(ids, "cpx_gestionnaire", "left")
    r = r.withColumn("cpx_gestionnaire", F.coalesce(F.col("cpx_gestionnaire"), F.lit("prive")))
    r = tag_by_geometry(r, zones, "intersects")
    r = r.where(rules.road_open_as_written(F.col("acces_vehicule_leger"), F.col("id_zonage").isNotNull()))
    return r.select(
        "id_troncon", "cleabs", "nature", "importance", "acces_vehicule_leger",
        F.col("cpx_toponyme_route_nommee").alias("nom_voie"), "cpx_numero", "cpx_classement_administratif",
        "cpx_gestionnaire", F.col("lanes").alias("nombre_de_voies"), F.col("width").alias("largeur_de_chaussee"),
        "deb_m", F.lit(None).cast("string").alias("source"), "geom", "id_gest",
        F.col("id_zonage").cast("long").alias("id_zonage"),
    )


def write_road_network(spark: SparkSession, lay: Layers, out_root: str) -> DataFrame:
    """Write the manager table (``out_root/gestionnaire``) and the road network with its ids (``out_root/routes``)."""
    from clearance.operators.writes import publish_table

    managers = publish_table(road_managers_from(lay.troncon_de_route), f"{out_root}/gestionnaire")
    return publish_table(road_network_from(lay.troncon_de_route, managers, lay.old200m), f"{out_root}/routes")


def roads_unified(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The road network table of open roads, as written to ``out_root/routes`` beside the manager table it refers to
    (without ``out_root`` under the session's checkpoint folder)."""
    from clearance.session import scratch_path

    return write_road_network(spark, Layers(spark, root), (out_root or scratch_path(spark, "road-network")).rstrip("/"))


def road_zone_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each road row with the smallest obligation zone id it touches and the number of such zones."""
    lay = Layers(spark, root)
    r = tag_by_geometry(lay.troncon_de_route.select("cleabs", "date_modification", "geom"), lay.old200m,
                        "intersects", count_out="n_zones")
    return r.select("cleabs", "date_modification", F.col("id_zonage").cast("long").alias("id_zonage"), "n_zones")


def open_roads_in_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each road row flagged by the open-and-subject filter, as written and as intended."""
    lay = Layers(spark, root)
    r = tag_by_geometry(lay.troncon_de_route.select("cleabs", "acces_vehicule_leger", "geom"), lay.old200m,
                        "intersects")
    in_zone = F.col("id_zonage").isNotNull()
    acc = F.col("acces_vehicule_leger")
    return r.select(
        "cleabs", in_zone.alias("in_zone"), rules.road_open_as_written(acc, in_zone).alias("as_written"),
        rules.road_open_intended(acc, in_zone).alias("intended"),
    )


def latest_road_segments(spark: SparkSession, root: str, held_root: str | None = None) -> DataFrame:
    """One current row per road segment id: newest modification date wins, late and repeated deliveries lose.

    The road layer is upserted by ``cleabs`` into the held road table at ``held_root`` (a fresh one under the
    session's checkpoint folder by default); the returned rows are the held table's new snapshot.
    """
    from clearance.session import scratch_path

    held_root = held_root or scratch_path(spark, "held-roads")
    return merge_into_held(spark, held_root, Layers(spark, root).troncon_de_route)


def merge_into_held(spark: SparkSession, held_root: str, deliveries: DataFrame,
                    key: str = "cleabs", stamp: str = "date_modification") -> DataFrame:
    """Upsert a delivery into the held segment table at ``held_root`` and return the table's new content.

    Per ``key`` the newest ``stamp`` of held and delivered rows wins. The result is written as the table's next snapshot,
    so a failed run leaves the held table as it was.
    """
    from clearance.operators.writes import publish_table, read_latest_version

    held = read_latest_version(spark, held_root, deliveries.schema)
    merged = latest_by_key(deliveries, key, stamp) if held is None else upsert_latest(held, deliveries, key, stamp)
    return publish_table(merged.select(deliveries.columns), held_root)


def latest_rail_segments(spark: SparkSession, root: str, held_root: str | None = None) -> DataFrame:
    """One current row per railway segment id, upserted by ``cleabs`` into the held railway table at ``held_root``
    (a fresh one under the session's checkpoint folder by default); returns the held table's new snapshot."""
    from clearance.session import scratch_path

    held_root = held_root or scratch_path(spark, "held-rails")
    return merge_into_held(spark, held_root, Layers(spark, root).troncon_de_voie_ferree)


def _ts(t) -> F.Column:
    if isinstance(t, str):
        return F.to_timestamp(F.lit(t))
    if isinstance(t, _dt.datetime):
        return F.lit(t).cast("timestamp")
    return F.lit(t)


DEFAULT_SINCE = "2026-01-01 00:00:00"


def road_changes_since(spark: SparkSession, root: str, t=DEFAULT_SINCE) -> DataFrame:
    """Road segments whose current version is newer than ``t``: 'new' (no version at or before t) or 'updated'."""
    roads = Layers(spark, root).troncon_de_route.where(F.col("date_modification").isNotNull())
    since = _ts(t)
    agg = roads.groupBy("cleabs").agg(
        F.max("date_modification").alias("date_modification"),
        F.max(F.when(F.col("date_modification") <= since, F.lit(1)).otherwise(F.lit(0))).alias("_prior"),
    )
    return agg.where(F.col("date_modification") > since).select(
        "cleabs", "date_modification",
        F.when(F.col("_prior") == 1, F.lit("updated")).otherwise(F.lit("new")).alias("change"),
    )


def communes_to_refresh_from(roads: DataFrame, communes: DataFrame, t=DEFAULT_SINCE) -> DataFrame:
    """Communes touched by any version of a segment that has a row modified after ``t``.

    A segment changed after ``t`` counts through every delivered version, the ones before ``t`` included: a segment
    that moved flags the commune it left as well as the one it reached.
    """
    changed = roads.where(F.col("date_modification") > _ts(t)).select("cleabs").distinct()
    versions = roads.join(changed, "cleabs", "left_semi").select("cleabs", F.col("geom").alias("r_geom"))
    c = communes.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom"))
    pairs = spatial_join(c, versions, cell=NETWORK_CELL, left_geom="c_geom", right_geom="r_geom", large=["c_geom"])
    return pairs.groupBy("insee").agg(F.countDistinct("cleabs").alias("n_segments"))


def communes_to_refresh(spark: SparkSession, root: str, t=DEFAULT_SINCE) -> DataFrame:
    """Communes touched by a road segment changed after ``t`` (any of its versions), with the number of such
    segments."""
    lay = Layers(spark, root)
    return communes_to_refresh_from(lay.troncon_de_route, lay.geo_commune, t)


def power_lines_within_zones(spark: SparkSession, root: str) -> DataFrame:
    """Per commune and manager: tagged power lines (lying wholly in a zone) touching the commune, and their length."""
    lay = Layers(spark, root)
    lines = power_lines_from(lay.reseau_aerien_ore, lay.ligne_electrique, lay.old200m)
    lines = lines.where(F.col("id_zonage").isNotNull())
    lines = lines.select("id_ligne_elec", "id_gest", F.col("geom").alias("l_geom"))
    c = lay.geo_commune.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom"))
    pairs = spatial_join(c, lines, cell=NETWORK_CELL, left_geom="c_geom", right_geom="l_geom", large=["c_geom"])
    return pairs.groupBy("insee", "id_gest").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(G.length("l_geom")).alias("length_m")
    )


def length_in_zones_by_commune(lines: DataFrame, communes: DataFrame, zones: DataFrame, group: str) -> DataFrame:
    """(insee, group, length_m, n_lines): length of the lines ``l_geom`` inside a commune and the union of the zones.

    ``line_id`` tells the lines apart; those without length there are left out.
    """
    c = communes.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom"))
    lc = spatial_join(c, lines, cell=NETWORK_CELL, left_geom="c_geom", right_geom="l_geom", large=["c_geom"])
    lc = G.with_columns_once(lc, {"lc_geom": G.intersection("l_geom", "c_geom")}).drop("l_geom", "c_geom")
    z = zones.select(F.col("geom").alias("z_geom"))
    cut = cut_by_union(lc, z, ["insee", "line_id", group], "lc_geom", "z_geom", NETWORK_CELL)
    cut = G.with_columns_once(cut, {"_len": G.length("clipped")}).where(F.col("_len") > 0)
    return cut.groupBy("insee", group).agg(F.sum("_len").alias("length_m"), F.count(F.lit(1)).alias("n_lines"))


def power_line_length_by_voltage(spark: SparkSession, root: str) -> DataFrame:
    """Length of power lines inside obligation zones per commune and voltage class (tension for BT/HTA lines)."""
    lay = Layers(spark, root)
    low = lay.reseau_aerien_ore.select(F.col("tension").alias("voltage"), F.col("geom").alias("l_geom"))
    lines = low.unionByName(lay.ligne_electrique.select("voltage", F.col("geom").alias("l_geom")))
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    return length_in_zones_by_commune(lines, lay.geo_commune, lay.old200m, "voltage")


def road_length_in_zone_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Length of the current road network inside obligation zones per commune and administrative class."""
    lay = Layers(spark, root)
    roads = latest_by_key(lay.troncon_de_route).select(
        F.col("cleabs").alias("line_id"), "cpx_classement_administratif", F.col("geom").alias("l_geom")
    )
    out = length_in_zones_by_commune(roads, lay.geo_commune, lay.old200m, "cpx_classement_administratif")
    return out.withColumnRenamed("n_lines", "n_segments")


def road_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected parts of the current road network (segments touching), with size and total length."""
    roads = latest_by_key(Layers(spark, root).troncon_de_route).where(F.col("geom").isNotNull())
    roads = roads.select("cleabs", "geom")
    comps = components_with_area(roads, "cleabs", NETWORK_CELL, NETWORK_CELL * 4, "component_id", "n_segments", None)
    lengths = roads.select("cleabs", G.length("geom").alias("_l"))
    total = comps.join(lengths, "cleabs").groupBy("component_id").agg(F.sum("_l").alias("length_m"))
    return comps.join(total, "component_id").select("cleabs", "component_id", "n_segments", "length_m")


# Reference SQL (DuckDB) for the exact road-rule and road-version queries.
ROAD_CLEARING_DEPTHS_SQL = """
with r as (
  select cleabs, date_modification,
    case when cpx_classement_administratif = 'Autoroute/Route nommée' then 20
         when cpx_classement_administratif in ('Départementale', 'Départementale/Route nommée', 'Nationale',
                                               'Nationale/Route nommée') then 10
         else 5 end as deb_m,
    case when nombre_de_voies is null or nombre_de_voies < 1 then 1 else nombre_de_voies end as lanes,
    cast(round_even(largeur_de_chaussee, 0) as integer) as w0,
    coalesce(cpx_gestionnaire, 'prive') as gestionnaire
  from troncon_de_route
)
select cleabs, date_modification, deb_m, lanes,
       case when w0 is null or w0 < 1 then 1 else w0 end as width,
       deb_m + (case when w0 is null or w0 < 1 then 1 else w0 end) * lanes as radius_m, gestionnaire
from r
"""

ROAD_CHANGES_SINCE_SQL = """
select cleabs, max(date_modification) as date_modification,
       case when bool_or(date_modification <= timestamptz '2026-01-01 00:00:00+00') then 'updated' else 'new' end as change
from troncon_de_route where date_modification is not null group by cleabs
having max(date_modification) > timestamptz '2026-01-01 00:00:00+00'
"""
