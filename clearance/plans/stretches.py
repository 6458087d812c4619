"""Road segments joined into continuous stretches of one manager, to plan roadside clearing works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.functions import rules
from clearance.operators.components import connected_components
from clearance.operators.dissolve import union_area
from clearance.operators.latest import latest_by_key
from clearance.operators.spatial import spatial_join
from clearance.operators.writes import stored_rows
from clearance.plans.networks import NETWORK_CELL, road_rules, tag_by_geometry
from clearance.sources.layers import Layers

#: What two segments must have in common to be cleared as one.
ALIKE = ["cpx_gestionnaire", "cpx_numero", "radius_m"]


def stretch_links(segments: DataFrame) -> DataFrame:
    """Pairs ``src, dst`` of segments that continue each other: at a point where their two ends and no third meet.

    ``segments`` has ``cleabs``, ``geom`` and the columns of ``ALIKE``. Each point takes one aggregation over the ends that
    lie on it, however many roads meet there.
    """
    both = segments.select("cleabs", F.struct(*ALIKE).alias("alike"), G.ends("geom").alias("e"))
    at = F.explode(F.array(F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y")), F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y"))))
    ends = both.select("cleabs", "alike", at.alias("at")).select("at.x", "at.y", F.struct("cleabs", "alike").alias("end"))
    points = ends.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("end").alias("a"), F.max("end").alias("b"))
    joined = (F.col("n") == 2) & (F.col("a.cleabs") != F.col("b.cleabs")) & F.col("a.alike").eqNullSafe(F.col("b.alike"))
    return points.where(joined).select(F.col("a.cleabs").alias("src"), F.col("b.cleabs").alias("dst"))


def road_clearing_stretches_from(roads: DataFrame, zones: DataFrame) -> DataFrame:
    """Stretches of open roads that meet a zone, with their length and the area to clear beside them.

    ``roads`` has one row per segment. The segments of a stretch are put together before the buffer, which so has the
    shape it would have around one unsplit road. Land in several zones counts once; its area is added up over grid cells.
    """
    tagged = tag_by_geometry(road_rules(roads.where(F.col("geom").isNotNull())), zones, "intersects")
    open_roads = rules.road_open_as_written(F.col("acces_vehicule_leger"), F.col("id_zonage").isNotNull())
    segments = stored_rows(tagged.where(open_roads).select("cleabs", *ALIKE, "id_zonage", "geom"), "open-segments")
    labels = connected_components(segments.select(F.col("cleabs").alias("node")), stretch_links(segments), out="stretch_id")
    stretches = segments.join(labels.withColumnRenamed("node", "cleabs"), "cleabs").groupBy("stretch_id", *ALIKE).agg(
        F.count(F.lit(1)).alias("n_segments"), F.sum(G.length("geom")).alias("length_m"), F.max("id_zonage").alias("id_zonage"),
        F.collect_list("geom").alias("lines"),
    )
    stretches = stored_rows(stretches.where(F.col("id_zonage").isNotNull()), "stretches")
    buffers = stretches.select("stretch_id", G.buffer(G.merge_lines("lines"), F.col("radius_m")).alias("geom"))
    z = zones.where(F.col("geom").isNotNull()).select(F.col("geom").alias("z_geom"))
    pairs = spatial_join(buffers, z, cell=NETWORK_CELL, left_geom="geom", right_geom="z_geom", predicate="bbox", large=["z_geom"])
    land = union_area(pairs.select("stretch_id", G.intersection("geom", "z_geom").alias("part")), ["stretch_id"], "part", out="surface_m2")
    return stretches.join(land, "stretch_id", "left").select(
        "stretch_id", "cpx_gestionnaire", "cpx_numero", "n_segments", "length_m", F.coalesce("surface_m2", F.lit(0.0)).alias("surface_m2")
    )


def road_clearing_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Continuous stretches of the current open roads of one manager, with length and area to clear."""
    lay = Layers(spark, root)
    return road_clearing_stretches_from(latest_by_key(lay.troncon_de_route), lay.old200m)
