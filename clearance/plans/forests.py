"""Forest near obligation zones, per commune: the massif that drives linear obligations, and forest groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.dissolve import dissolve
from clearance.operators.spatial import spatial_join
from clearance.plans.zones import components_with_area
from clearance.sources.layers import Layers

FOREST_CELL = 500.0
FOREST_BUFFER_M = 20.0


def zone_forests(forests: DataFrame, zones: DataFrame, cell: float = FOREST_CELL) -> DataFrame:
    """Forest rows touching at least one obligation zone (a spatial semi join: each forest row at most once)."""
    f = forests.where(F.col("geom").isNotNull()).withColumn("_fk", F.monotonically_increasing_id())
    z = zones.where(F.col("geom").isNotNull()).select(F.col("geom").alias("z_geom"))
    hit = spatial_join(f.select("_fk", "geom"), z, cell=cell, left_geom="geom", right_geom="z_geom", large=["z_geom"])
    return f.join(hit.select("_fk").distinct(), "_fk", "left_semi")


def commune_forest_pairs(forests: DataFrame, zones: DataFrame, communes: DataFrame,
                         cell: float = FOREST_CELL) -> DataFrame:
    """(insee, forest key, forest geometry) for forest rows touching both the commune and some zone."""
    zf = zone_forests(forests, zones, cell).select("_fk", "id", F.col("geom").alias("f_geom"))
    c = communes.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom"))
    pairs = spatial_join(c, zf, cell=cell, left_geom="c_geom", right_geom="f_geom", large=["c_geom"])
    return pairs.select("insee", "_fk", "id", "f_geom")


def commune_forest_dissolve(spark: SparkSession, root: str) -> DataFrame:
    """Per commune, the union of the zone-touching forest polygons that touch it, with count and area."""
    lay = Layers(spark, root)
    pairs = commune_forest_pairs(lay.bd_foret, lay.old200m, lay.geo_commune)
    counts = pairs.groupBy("insee").agg(F.count(F.lit(1)).alias("n_forests"))
    merged = dissolve(pairs, ["insee"], "f_geom", out="geom")
    return counts.join(merged, "insee").select("insee", "n_forests", G.area("geom").alias("forest_m2"), "geom")


def forest_buffer_dissolve(spark: SparkSession, root: str) -> DataFrame:
    """Per commune, the union of the 20 m buffers of the same forest set, as the railway branch uses it."""
    lay = Layers(spark, root)
    pairs = commune_forest_pairs(lay.bd_foret, lay.old200m, lay.geo_commune)
    grown = pairs.withColumn("f_geom", G.buffer("f_geom", FOREST_BUFFER_M))
    merged = dissolve(grown, ["insee"], "f_geom", out="geom")
    return merged.select("insee", G.area("geom").alias("forest20_m2"), "geom")


def forest_massifs(spark: SparkSession, root: str) -> DataFrame:
    """Forest polygons grouped into massifs connected by overlap or contact, with each massif's union area."""
    f = Layers(spark, root).bd_foret.where(F.col("geom").isNotNull()).select("id", "geom")
    return components_with_area(f, "id", FOREST_CELL, 2000.0, "massif_id", "n_forests", "massif_m2")
