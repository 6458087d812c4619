"""Maintenance jobs: geometry repair before overlay, and removal of pieces repeated across communes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.plans.linear import linear_obligations_from
from clearance.plans.roads import road_obligations_from
from clearance.sources.layers import Layers


def geometry_repair(spark: SparkSession, root: str) -> DataFrame:
    """Invalid parcel and zone polygons with their area before and after repair and the validity after it."""
    lay = Layers(spark, root)
    parcels = lay.parcelle_info.select(F.lit("parcelle_info").alias("layer"), F.col("geo_parcelle").alias("feature_id"), "geom")
    zones = lay.old200m.select(F.lit("old200m").alias("layer"), F.col("fid").cast("string").alias("feature_id"), "geom")
    bad = parcels.unionByName(zones).where(F.col("geom").isNotNull() & ~G.is_valid("geom"))
    fixed = bad.withColumn("repaired", G.make_valid("geom"))
    return fixed.select(
        "layer", "feature_id", G.geom_type("geom").alias("type_before"), G.area("geom").alias("area_before"),
        G.geom_type("repaired").alias("type_after"), G.area("repaired").alias("area_after"),
        G.is_valid("repaired").alias("valid_after"), F.col("repaired").alias("geom"),
    )


def cross_commune_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """What each line or road obliges to clear on each parcel, listed once over all communes.

    A feature that crosses several communes brings pieces on the same parcel in each of them, cut slightly differently.
    The pieces of one feature on one parcel are united, so no land is counted twice; the row names the smallest
    commune code and the number of communes that listed a piece.
    """
    lay = Layers(spark, root)
    li = linear_obligations_from(lay).select(
        F.lit("linear").alias("kind"), "insee",
        F.coalesce(F.col("id_ligne_elec").cast("string"), F.concat(F.lit("vf:"), F.col("id_vf").cast("string"))).alias("feature"),
        "geo_parcelle", "surface_m2", "gestionnaire", "geom",
    )
    ro = road_obligations_from(lay.troncon_de_route, lay.old200m, lay.geo_commune, lay.parcelle_info).select(
        F.lit("road").alias("kind"), "insee", F.col("cleabs").alias("feature"), "geo_parcelle", "surface_m2",
        "gestionnaire", "geom",
    )
    both = li.unionByName(ro)
    united = both.groupBy("kind", "feature", "geo_parcelle").agg(
        F.min("insee").alias("insee"), F.countDistinct("insee").alias("n_communes"),
        F.min("gestionnaire").alias("gestionnaire"), G.union_all(F.collect_list("geom")).alias("geom"),
    )
    return united.select(
        "kind", "insee", "feature", "geo_parcelle", G.area("geom").alias("surface_m2"), "gestionnaire", "n_communes", "geom"
    )
