"""Obligation zones against parcels and urban-plan zoning: exposure, owner counts, situation, zone groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.functions import rules
from clearance.operators.components import connected_components
from clearance.operators.dissolve import part_around, union_area
from clearance.operators.spatial import spatial_join, with_bbox
from clearance.operators.topk import top_k_per_group
from clearance.sources.layers import Layers, commune_code

PARCEL_COLUMNS = ["geo_parcelle", "comptecommunal", "proprietaire", "adresse", "codecommune", "geom"]


def row_key(cols) -> F.Column:
    """64-bit content hash of a row: rows with equal content share it, so exact repeats collapse by key."""
    # the hash skips nulls, so it also takes in which columns are null
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def parcel_zone_exposure_from(parcels: DataFrame, zones: DataFrame, cell: float = 500.0,
                              union_cell: float = 1000.0) -> DataFrame:
    """Area and share of each distinct parcel row inside the union of the zones, for rows with positive overlap.

    Each (parcel, zone) overlap piece is cut on a grid and unioned per (parcel row, cell), so overlapping zones count
    once and no group grows with the data.
    """
    p = parcels.where(F.col("geom").isNotNull()).withColumn("_rk", row_key(PARCEL_COLUMNS))
    z = zones.where(F.col("geom").isNotNull()).select(F.col("geom").alias("z_geom"))
    pairs = spatial_join(p.select("_rk", "geo_parcelle", "comptecommunal", "codecommune", "geom"), z, cell=cell,
                         left_geom="geom", right_geom="z_geom", predicate="bbox", large=["z_geom"])
    pieces = pairs.select(
        "_rk", "geo_parcelle", "comptecommunal", "codecommune", G.area("geom").alias("parcel_m2"),
        G.intersection("geom", "z_geom").alias("piece"),
    )
    keys = ["_rk", "geo_parcelle", "comptecommunal", "codecommune", "parcel_m2"]
    cov = union_area(pieces, keys, "piece", cell=union_cell, out="zone_m2").where(F.col("zone_m2") > 0)
    return cov.select(
        "geo_parcelle", "comptecommunal", "codecommune", "parcel_m2", "zone_m2",
        (F.col("zone_m2") / F.col("parcel_m2")).alias("share"),
    )


def parcel_zone_exposure(spark: SparkSession, root: str) -> DataFrame:
    lay = Layers(spark, root)
    return parcel_zone_exposure_from(lay.parcelle_info, lay.old200m)


def zone_owner_counts(spark: SparkSession, root: str, cell: float = 500.0) -> DataFrame:
    """Per obligation zone: distinct parcels overlapping it with positive area, their accounts and overlap area."""
    lay = Layers(spark, root)
    p = lay.parcelle_info.select("geo_parcelle", "comptecommunal", "geom")
    z = lay.old200m.select("fid", F.col("geom").alias("z_geom"))
    pairs = spatial_join(p, z, cell=cell, left_geom="geom", right_geom="z_geom", predicate="bbox", large=["z_geom"])
    pos = G.with_columns_once(pairs, {"_a": G.intersection_area("geom", "z_geom")})
    pos = pos.select("fid", "geo_parcelle", "comptecommunal", "_a").where(F.col("_a") > 0)
    per_parcel = pos.groupBy("fid", "geo_parcelle").agg(F.max("_a").alias("_a"))
    totals = per_parcel.groupBy("fid").agg(F.count(F.lit(1)).alias("n_parcels"), F.sum("_a").alias("overlap_m2"))
    accounts = pos.where(F.col("comptecommunal").isNotNull()).groupBy("fid").agg(
        F.countDistinct("comptecommunal").alias("n_accounts")
    )
    return totals.join(accounts, "fid", "left").select(
        "fid", "n_parcels", F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"), "overlap_m2"
    )


def has_geometry(df: DataFrame, geom: str = "geom") -> bool:
    """Whether a layer holds at least one non-empty geometry (a cheap, pushed-down existence check)."""
    return not df.select(geom).where(F.col(geom).isNotNull()).where(~G.is_empty(geom)).isEmpty()


def situation_expr(geom: str, zoning_union: str, zoning_present: bool) -> F.Column:
    """Planning situation of ``geom`` against the union of the urban zones touching it (null union: none touch)."""
    if not zoning_present:
        return F.lit(None).cast("string")
    return (
        F.when(F.col(zoning_union).isNull(), F.lit(rules.SITUATION_OUTSIDE))
        .when(G.within(geom, zoning_union), F.lit(rules.SITUATION_INSIDE))
        .when(G.disjoint(geom, zoning_union), F.lit(rules.SITUATION_OUTSIDE))
        .otherwise(F.lit(rules.SITUATION_ACROSS))
    )


def zoning_union_per_key(features: DataFrame, key: str, geom: str, zoning: DataFrame, cell: float) -> DataFrame:
    """(key, zoning_union): union of the urban zones touching each feature, of which only the part around it is built."""
    z = zoning.where(F.col("geom").isNotNull()).select(F.col("geom").alias("zz_geom"))
    pairs = spatial_join(features.select(key, geom), z, cell=cell, left_geom=geom, right_geom="zz_geom",
                         large=["zz_geom"])
    near = with_bbox(pairs, geom, "_box").select(key, part_around("zz_geom", F.col("_box")).alias("_near"))
    return near.groupBy(key).agg(G.union_all(F.collect_list("_near")).alias("zoning_union"))


def parcel_urban_situation(spark: SparkSession, root: str, cell: float = 500.0) -> DataFrame:
    """Every distinct parcel row inside, outside or across the urban-plan zones."""
    lay = Layers(spark, root)
    zoning = lay.zonage_global
    present = has_geometry(zoning)
    p = lay.parcelle_info.where(F.col("geom").isNotNull()).withColumn("_rk", row_key(PARCEL_COLUMNS))
    p = p.dropDuplicates(["_rk", "geo_parcelle"]).select("_rk", "geo_parcelle", "codecommune", "geom")
    zu = zoning_union_per_key(p, "_rk", "geom", zoning, cell)
    j = p.join(zu, "_rk", "left")
    return j.select("geo_parcelle", "codecommune", situation_expr("geom", "zoning_union", present).alias("situation"))


def field_audit_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 0) -> DataFrame:
    """Per commune, a seeded uniform sample of at most k zone-exposed parcels for field inspection."""
    lay = Layers(spark, root)
    cand = parcel_zone_exposure_from(lay.parcelle_info, lay.old200m)
    cand = cand.groupBy(commune_code().alias("insee"), "geo_parcelle").agg(F.max("zone_m2").alias("zone_m2"))
    cand = cand.withColumn("_r", F.xxhash64(F.lit(int(seed)), F.col("geo_parcelle")))
    top = top_k_per_group(cand, ["insee"], [F.col("_r"), F.col("geo_parcelle")], k, spread=["geo_parcelle"])
    return top.select("insee", "geo_parcelle", "zone_m2")


def zone_components(spark: SparkSession, root: str, cell: float = 500.0, union_cell: float = 1000.0) -> DataFrame:
    """Groups of obligation zones connected by overlap or contact, with each group's dissolved area."""
    z = Layers(spark, root).old200m.where(F.col("geom").isNotNull()).select("fid", "geom")
    return components_with_area(z, "fid", cell, union_cell, "group_id", "n_zones", "group_m2")


def components_with_area(features: DataFrame, key: str, cell: float, union_cell: float,
                         comp: str, size: str, area_col: str | None) -> DataFrame:
    """Connected components of features by intersection, with component size and (unless ``area_col`` is None)
    the area of the union of each component's geometries."""
    other = features.select(F.col(key).alias("_o"), F.col("geom").alias("o_geom"))
    edges = spatial_join(features.select(key, "geom"), other, cell=cell, left_geom="geom", right_geom="o_geom")
    edges = edges.where(F.col(key) < F.col("_o")).select(F.col(key).alias("src"), F.col("_o").alias("dst"))
    labels = connected_components(features.select(F.col(key).alias("node")), edges, out=comp)
    labels = labels.withColumnRenamed("node", key)
    tagged = features.join(labels, key)
    sizes = labels.groupBy(comp).agg(F.count(F.lit(1)).alias(size))
    if area_col is None:
        return labels.join(sizes, comp).select(key, comp, size)
    areas = union_area(tagged, [comp], "geom", cell=union_cell, out=area_col)
    return labels.join(sizes, comp).join(areas, comp, "left").select(key, comp, size, area_col)
