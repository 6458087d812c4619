"""Reports over the obligation tables: totals per commune, kind, status, account, manager; grids; rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.dissolve import union_area
from clearance.operators.numbering import numbered
from clearance.operators.spatial import pieces_in_cells, spatial_join
from clearance.operators.topk import top_k_per_group
from clearance.operators.writes import stored_rows
from clearance.plans.addresses import account_addresses_from
from clearance.plans.buildings import building_obligations_from
from clearance.plans.communes import commune_zone_coverage_from, selected_communes_from
from clearance.plans.linear import linear_obligations_from
from clearance.plans.roads import road_obligations_from
from clearance.sources.layers import Layers, commune_code

# grid cell side (m) for pairing per-parcel unions: about the extent of a large parcel
OVERLAP_CELL = 250.0


def _buildings(lay: Layers) -> DataFrame:
    return building_obligations_from(lay.result_final, lay.parcelle_info, lay.zonage_global)


def _roads(lay: Layers) -> DataFrame:
    return road_obligations_from(lay.troncon_de_route, lay.old200m, lay.geo_commune, lay.parcelle_info)


def all_obligations(lay: Layers, columns=("insee", "geo_parcelle", "surface_m2")) -> DataFrame:
    """Rows of the three obligation kinds with a ``kind`` column ('building', 'linear', 'road')."""
    cols = list(columns)
    b = _buildings(lay).select(*cols).withColumn("kind", F.lit("building"))
    li = linear_obligations_from(lay).select(*cols).withColumn("kind", F.lit("linear"))
    r = _roads(lay).select(*cols).withColumn("kind", F.lit("road"))
    return b.unionByName(li).unionByName(r)


def obligation_area_by_commune(spark: SparkSession, root: str) -> DataFrame:
    """Rows, area and distinct parcels per commune and obligation kind (all communes)."""
    o = all_obligations(Layers(spark, root))
    return o.groupBy("insee", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("surface_m2").alias("surface_m2"),
        F.countDistinct("geo_parcelle").alias("n_parcels"),
    )


def obligation_area_by_status(spark: SparkSession, root: str) -> DataFrame:
    b = _buildings(Layers(spark, root))
    return b.groupBy("insee", "obl_statut").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("obl_comptcom").alias("n_accounts"),
        F.sum("surface_m2").alias("surface_m2"),
    )


def urban_situation_summary(spark: SparkSession, root: str) -> DataFrame:
    b = _buildings(Layers(spark, root))
    return b.groupBy("insee", "situation").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("surface_m2").alias("surface_m2"))


def owner_obligation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per obliged account (across departments): name, status, rows, parcels, communes, area owed and own area."""
    b = _buildings(Layers(spark, root)).where(F.col("obl_comptcom").isNotNull())
    own = F.when(F.col("comptcom_prop") == F.col("obl_comptcom"), F.col("surface_m2")).otherwise(F.lit(0.0))
    return b.groupBy("obl_comptcom").agg(
        F.first("obl_nom").alias("obl_nom"), F.first("obl_statut").alias("obl_statut"),
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("geo_parcelle").alias("n_parcels"),
        F.countDistinct("insee").alias("n_communes"), F.sum("surface_m2").alias("surface_m2"),
        F.sum(own).alias("own_m2"),
    )


def top_obliged_owners(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k accounts owing the most building-clearing area in each department."""
    b = _buildings(Layers(spark, root)).where(F.col("obl_comptcom").isNotNull())
    per = b.groupBy(F.substring("insee", 1, 2).alias("department"), "obl_comptcom").agg(
        F.sum("surface_m2").alias("surface_m2"), F.first("obl_nom").alias("obl_nom")
    )
    top = top_k_per_group(per, ["department"], [F.col("surface_m2").desc(), F.col("obl_comptcom")], k,
                          spread=["obl_comptcom"])
    return top.select("department", "rank", "obl_comptcom", "obl_nom", "surface_m2")


def off_parcel_obligations(spark: SparkSession, root: str) -> DataFrame:
    """Where the obliged account clears land of another account: per commune and pair of accounts."""
    b = _buildings(Layers(spark, root))
    b = b.where(~F.col("obl_comptcom").eqNullSafe(F.col("comptcom_prop")))
    return b.groupBy("insee", "obl_comptcom", "comptcom_prop").agg(
        F.countDistinct("geo_parcelle").alias("n_parcels"), F.sum("surface_m2").alias("surface_m2")
    )


def overlapping_obligations(spark: SparkSession, root: str) -> DataFrame:
    """Parcels where the building-clearing zones of two different accounts overlap, with the shared area.

    Per (parcel, account) the pieces are unioned (a group bounded by the parcel). The unions of a parcel are paired
    by a grid spatial join keyed on the parcel id as well, so only unions whose boxes meet become candidates: a large
    parcel under many accounts' zones yields its overlapping pairs, not every pair of its accounts.
    """
    b = _buildings(Layers(spark, root)).where(F.col("obl_comptcom").isNotNull())
    u = b.groupBy("geo_parcelle", "obl_comptcom").agg(G.union_all(F.collect_list("geom")).alias("u"))
    a = u.select("geo_parcelle", F.col("obl_comptcom").alias("account_a"), F.col("u").alias("ua"))
    c = u.select(F.col("geo_parcelle").alias("_gp"), F.col("obl_comptcom").alias("account_b"), F.col("u").alias("ub"))
    j = spatial_join(a, c, cell=OVERLAP_CELL, left_geom="ua", right_geom="ub", predicate="bbox",
                     on=[("geo_parcelle", "_gp")])
    j = j.where(F.col("account_a") < F.col("account_b"))
    j = G.with_columns_once(j, {"overlap_m2": G.intersection_area("ua", "ub")})
    return j.select("geo_parcelle", "account_a", "account_b", "overlap_m2").where(F.col("overlap_m2") > 0)


def building_obligations_outside_zones(spark: SparkSession, root: str, cell: float = 500.0) -> DataFrame:
    """Per commune: building-clearing area, and the part of it outside every obligation zone."""
    lay = Layers(spark, root)
    # stored, because three branches match their rows by id
    b = stored_rows(_buildings(lay).select("id_obligation", "insee", "surface_m2", "geom"), "building-areas")
    z = lay.old200m.where(F.col("geom").isNotNull()).select(F.col("geom").alias("z_geom"))
    pieces = spatial_join(b.select("id_obligation", "geom"), z, cell=cell, left_geom="geom", right_geom="z_geom",
                          predicate="bbox", large=["z_geom"]).select("id_obligation", G.intersection("geom", "z_geom").alias("piece"))
    inside = union_area(pieces, ["id_obligation"], "piece", cell=cell * 2, out="_in")
    touched = spatial_join(b.select("id_obligation", "geom"), z, cell=cell, left_geom="geom", right_geom="z_geom",
                           large=["z_geom"])
    touched = touched.select("id_obligation").distinct().withColumn("_touch", F.lit(True))
    j = b.join(inside, "id_obligation", "left").join(touched, "id_obligation", "left")
    outside = F.greatest(F.lit(0.0), F.col("surface_m2") - F.coalesce(F.col("_in"), F.lit(0.0)))
    return j.groupBy("insee").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("surface_m2").alias("surface_m2"),
        F.sum(outside).alias("outside_m2"), F.sum(F.when(F.col("_touch").isNull(), 1).otherwise(0)).cast("long").alias("n_outside"),
    )


def parcels_multi_obligation(spark: SparkSession, root: str) -> DataFrame:
    """Parcels owing clearing under at least two obligation kinds, with the area per kind."""
    o = all_obligations(Layers(spark, root)).where(F.col("geo_parcelle").isNotNull())
    per = o.groupBy("geo_parcelle").agg(
        F.sum(F.when(F.col("kind") == "building", F.col("surface_m2")).otherwise(0.0)).alias("building_m2"),
        F.sum(F.when(F.col("kind") == "linear", F.col("surface_m2")).otherwise(0.0)).alias("linear_m2"),
        F.sum(F.when(F.col("kind") == "road", F.col("surface_m2")).otherwise(0.0)).alias("road_m2"),
        F.countDistinct("kind").cast("int").alias("n_kinds"),
    )
    return per.where(F.col("n_kinds") >= 2)


def manager_obligation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Linear and road clearing per commune, kind and network manager (a missing manager is one group)."""
    lay = Layers(spark, root)
    cols = ["insee", "gestionnaire", "geo_parcelle", "surface_m2"]
    li = linear_obligations_from(lay).select(*cols).withColumn("kind", F.lit("linear"))
    r = _roads(lay).select(*cols).withColumn("kind", F.lit("road"))
    return li.unionByName(r).groupBy("insee", "kind", "gestionnaire").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("geo_parcelle").alias("n_parcels"),
        F.sum("surface_m2").alias("surface_m2"),
    )


def obligation_heat_grid(spark: SparkSession, root: str, cell: float = 1000.0) -> DataFrame:
    """Obligation area per square grid cell and kind, each piece's area split exactly over the cells it covers."""
    o = all_obligations(Layers(spark, root), columns=("geom",))
    parts = pieces_in_cells(o, "geom", cell, "i", "j").select("i", "j", "kind", G.area("geom").alias("_a"))
    return parts.groupBy("i", "j", "kind").agg(F.sum("_a").alias("area_m2")).where(F.col("area_m2") > 0)


def commune_obligation_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per commune: parcels, zone share, selection flag, and building, linear and road clearing area."""
    lay = Layers(spark, root)
    communes = lay.geo_commune.select(F.col("geo_commune").alias("insee"), "idu", "tex2", F.col("geom").alias("c_geom"))
    parcels = lay.parcelle_info.groupBy(commune_code().alias("insee")).agg(F.countDistinct("geo_parcelle").alias("n_parcels"))
    share = commune_zone_coverage_from(communes, lay.old200m).select("insee", F.col("share").alias("zone_share"))
    selected = selected_communes_from(communes, lay.old200m).select("insee").withColumn("selected", F.lit(True))
    areas = all_obligations(lay).groupBy("insee").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("surface_m2"))).alias(f"{k}_m2") for k in ("building", "linear", "road")]
    )
    out = communes.select("insee", "tex2").join(parcels, "insee", "left").join(share, "insee", "left")
    out = out.join(selected, "insee", "left").join(areas, "insee", "left")
    return out.select(
        "insee", "tex2", F.coalesce("n_parcels", F.lit(0)).cast("long").alias("n_parcels"), "zone_share",
        F.coalesce("selected", F.lit(False)).alias("selected"),
        *[F.coalesce(F.col(f"{k}_m2"), F.lit(0.0)).alias(f"{k}_m2") for k in ("building", "linear", "road")],
    )


def obligee_notice_list_from(lay: Layers, *others: str) -> DataFrame:
    """One row per commune and obliged account; ``others`` names further columns of the account's address."""
    b = _buildings(lay).where(F.col("obl_comptcom").isNotNull())
    addr = account_addresses_from(lay.parcelle_info, lay.lien_adresse_parcelle, lay.adresse)
    per = b.groupBy("insee", "obl_comptcom").agg(
        F.first("obl_nom").alias("obl_nom"), F.first("obl_statut").alias("obl_statut"),
        F.countDistinct("geo_parcelle").alias("n_parcels"), F.sum("surface_m2").alias("surface_m2"),
        F.sort_array(F.collect_set("situation")).alias("situations"),
    )
    addr = addr.select(F.col("comptecommunal").alias("obl_comptcom"), "obl_adresse", *others)
    return per.join(addr, "obl_comptcom", "left").select(
        "insee", "obl_comptcom", "obl_nom", "obl_statut", "obl_adresse", "n_parcels", "surface_m2", "situations", *others
    )


def obligee_notice_list(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Mailing list of obliged parties per commune: name, status, postal address, parcels, area and situations.

    The list is written once as the next snapshot of ``out_root/notices`` (typed), and from that snapshot one CSV
    file per commune goes to ``out_root/notice_files/v=<n>``; the snapshot is returned. Without ``out_root`` both go
    to a fresh folder under the session's checkpoint folder.
    """
    from clearance.operators.writes import list_versions, publish_table
    from clearance.session import scratch_path

    out_root = (out_root or scratch_path(spark, "notices")).rstrip("/")
    notices = publish_table(obligee_notice_list_from(Layers(spark, root)), f"{out_root}/notices")
    version = list_versions(spark, f"{out_root}/notices")[-1]
    write_notice_files(notices, f"{out_root}/notice_files/v={version}")
    return notices


def write_notice_files(notices: DataFrame, path: str) -> None:
    """One CSV file per commune (folder ``insee=<code>``), columns in the standard order; ``path`` must be new.

    All rows of a commune go to one writer, which is what makes the file single; the list holds one row per
    (commune, obliged account), so a commune's share stays small even where its obligation rows are many.
    """
    flat = notices.withColumn("situations", F.concat_ws(";", "situations"))
    flat.repartition("insee").write.mode("errorifexists").option("header", True).partitionBy("insee").csv(path)


BATCH_COLUMNS = [
    "post_insee", "post_commune", "position", "insee", "obl_comptcom", "obl_nom", "obl_statut", "obl_adresse", "n_parcels",
    "surface_m2",
]


def owner_notice_batches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The notice list as one mailing batch per postal commune, numbered without gaps so that a party's notices follow
    each other; parties without an address form a batch of their own.

    The batches are written as CSV for printing, each in its order, to ``out_root/notice_batches`` (a new folder, by
    default under the session's checkpoint folder). A large batch is several files; their names sort in its order.
    """
    from clearance.session import scratch_path

    notices = obligee_notice_list_from(Layers(spark, root), "post_insee", "post_commune").drop("situations")
    batches = numbered(notices, ["post_insee"], ["obl_comptcom", "insee"]).select(BATCH_COLUMNS)
    batches = stored_rows(batches, "notice-batches")
    write_print_files(batches, f"{(out_root or scratch_path(spark, 'notice-batches')).rstrip('/')}/notice_batches")
    return batches


def write_print_files(batches: DataFrame, path: str) -> None:
    """CSV files per postal commune (folder ``batch=<code>``), rows by ``position``; ``path`` must be new."""
    order = ["batch", "position"]
    files = batches.withColumn("batch", F.col("post_insee")).repartitionByRange(*order).sortWithinPartitions(*order)
    files.write.mode("errorifexists").option("header", True).partitionBy("batch").csv(path)


def approx_obligation_area_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of building piece area per commune (Greenwald-Khanna sketches, mergeable
    across partitions, relative rank error 1/accuracy)."""
    b = _buildings(Layers(spark, root))
    q = F.percentile_approx("surface_m2", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("insee").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "insee", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
