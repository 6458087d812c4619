"""The land itself: faults of the parcel plan, and building-clearing land that no obligation row records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.components import connected_components
from clearance.operators.dissolve import part_around
from clearance.operators.spatial import explode_cells, spatial_join, with_bbox
from clearance.operators.writes import stored_rows
from clearance.sources.layers import Layers

PARCEL_CELL = 250.0
#: Areas (m²) up to this come from rounding.
LEAST_M2 = 0.01
#: Borders (m) up to this come from rounding, too.
LEAST_M = 1e-6
#: A parcel this near (m) to a gap encloses it.
NEAR_M = 0.001


def building_zone_balance_from(results: DataFrame, parcels: DataFrame, cell: float = PARCEL_CELL) -> DataFrame:
    """Each building zone's area split into land on its own commune's parcels, on other parcels only, and on none.

    Of every parcel only the part around the zone is kept, and overlapping or repeated parcels are united, so a zone's
    row never grows with the plan. Areas below ``LEAST_M2`` are given as 0.
    """
    r = results.select("id", "insee", F.col("geom").alias("r_geom"))
    p = parcels.select("geo_parcelle", "codecommune", F.col("geom").alias("p_geom"))
    pairs = spatial_join(r, p, cell=cell, left_geom="r_geom", right_geom="p_geom", predicate="bbox")
    own = (F.expr("right(insee, 3)") == F.col("codecommune")) & (F.expr("left(insee, 2)") == F.substring("geo_parcelle", 1, 2))
    near = with_bbox(pairs, "r_geom", "_box").select("id", "r_geom", own.alias("own"), part_around("p_geom", F.col("_box")).alias("part"))
    land = near.groupBy("id").agg(
        F.first("r_geom").alias("r_geom"), F.collect_list("part").alias("every"), F.collect_list(F.when(F.col("own"), F.col("part"))).alias("own")
    )
    land = G.with_columns_once(land, {
        "on_own": G.intersection_area("r_geom", G.union_all("own")), "on_any": G.intersection_area("r_geom", G.union_all("every")),
    }).select("id", "on_own", "on_any")

    def shown(area: F.Column) -> F.Column:
        return F.when(area >= LEAST_M2, area).otherwise(F.lit(0.0))

    zone, on_own, on_any = (F.coalesce(c, F.lit(0.0)) for c in (G.area("geom"), F.col("on_own"), F.col("on_any")))
    return results.join(land, "id", "left").select(
        "id", "insee", shown(zone).alias("zone_m2"), shown(on_own).alias("recorded_m2"), shown(on_any - on_own).alias("border_m2"),
        shown(zone - on_any).alias("no_parcel_m2"),
    )


def building_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    """Building-clearing land that no obligation row records, because it lies across the commune border or on no parcel."""
    lay = Layers(spark, root)
    return building_zone_balance_from(lay.result_final, lay.parcelle_info)


def parcel_overlaps(plan: DataFrame, cell: float = PARCEL_CELL) -> DataFrame:
    """Pairs of parcels that share land: ``kind, parcels, surface_m2, geom``. ``plan`` has one shape per parcel."""
    other = plan.select(F.col("geo_parcelle").alias("other"), F.col("geom").alias("o_geom"))
    pairs = spatial_join(plan, other, cell=cell, left_geom="geom", right_geom="o_geom", predicate="bbox")
    pairs = pairs.where(F.col("geo_parcelle") < F.col("other"))
    shared = G.with_columns_once(pairs, {"shared": G.intersection_polygonal("geom", "o_geom")})
    shared = G.with_columns_once(shared, {"surface_m2": G.area("shared")}).where(F.col("surface_m2") > LEAST_M2)
    return shared.select(F.lit("overlap").alias("kind"), F.array("geo_parcelle", "other").alias("parcels"), "surface_m2", F.col("shared").alias("geom"))


def parcel_gaps(plan: DataFrame, cell: float = 4 * PARCEL_CELL) -> DataFrame:
    """Land without a parcel that parcels enclose on all sides: ``kind, parcels, surface_m2, geom``.

    The plane is looked at in square cells. What the parcels leave free of a cell falls into connected pieces, and pieces of
    neighbouring cells belong together where they share a stretch of the border. A gap is a group of pieces of which none
    borders on a cell without parcels, where the land is open. So no task holds more than a cell or a gap, although the
    land outside the plan surrounds it as a whole. ``cell`` is in whole metres.
    """
    inside = explode_cells(with_bbox(plan, "geom", "_box"), "_box", cell, "gx", "gy")
    cells = inside.groupBy("gx", "gy").agg(G.union_all(F.collect_list("geom")).alias("land"))

    def square(x: str, y: str) -> F.Column:
        side = F.lit(float(cell))
        return G.rect(F.col(x) * side, F.col(y) * side, (F.col(x) + 1) * side, (F.col(y) + 1) * side)

    free = cells.select("gx", "gy", F.explode(G.polygons(G.difference(square("gx", "gy"), "land"))).alias("geom"))
    free = stored_rows(free, "free-land").withColumn("piece", F.monotonically_increasing_id())

    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    beside = free.select("piece", "gx", "gy", "geom", F.explode(steps).alias("to"))
    beside = beside.select("piece", "geom", "gx", "gy", (F.col("gx") + F.col("to.dx")).alias("nx"), (F.col("gy") + F.col("to.dy")).alias("ny"))
    # the piece and the next cell only have a line in common
    edges = G.with_columns_once(beside, {"edge": G.intersection("geom", square("nx", "ny"))}).where(G.length("edge") > LEAST_M)
    edges = stored_rows(edges.select("piece", "gx", "gy", "nx", "ny", "edge"), "free-borders")
    open_land = edges.join(cells.select(F.col("gx").alias("nx"), F.col("gy").alias("ny")), ["nx", "ny"], "left_anti")
    there = edges.select(F.col("piece").alias("dst"), F.col("nx").alias("gx"), F.col("ny").alias("gy"), F.col("gx").alias("nx"), F.col("gy").alias("ny"), F.col("edge").alias("_edge"))
    joined = edges.where((F.col("nx") > F.col("gx")) | (F.col("ny") > F.col("gy"))).join(there, ["gx", "gy", "nx", "ny"])
    links = joined.where(G.intersection_length("edge", "_edge") > LEAST_M).select(F.col("piece").alias("src"), "dst")
    groups = connected_components(free.select(F.col("piece").alias("node")), links, out="gap").withColumnRenamed("node", "piece")
    groups = stored_rows(groups, "free-groups")
    outside = open_land.select("piece").distinct().join(groups, "piece").select("gap").distinct()
    enclosed = groups.join(outside, "gap", "left_anti")
    # the shared borders of pieces vanish in their union
    gaps = free.join(enclosed, "piece").groupBy("gap").agg(G.union_all(F.collect_list("geom")).alias("geom"))
    gaps = G.with_columns_once(gaps, {"surface_m2": G.area("geom")}).where(F.col("surface_m2") > LEAST_M2)
    gaps = stored_rows(gaps, "gaps")
    p = plan.select("geo_parcelle", F.col("geom").alias("p_geom"))
    near = spatial_join(gaps, p, cell=cell, left_geom="geom", right_geom="p_geom", predicate="bbox", within_distance=NEAR_M)
    near = near.where(G.distance("geom", "p_geom") <= NEAR_M)
    around = near.groupBy("gap").agg(F.sort_array(F.collect_set("geo_parcelle")).alias("parcels"))
    return gaps.join(around, "gap").select(F.lit("gap").alias("kind"), "parcels", "surface_m2", "geom")


def parcel_plan_faults_from(parcels: DataFrame) -> DataFrame:
    """Overlaps and enclosed gaps of the parcel plan; rows repeated for one parcel are united first."""
    plan = parcels.where(F.col("geom").isNotNull()).groupBy("geo_parcelle").agg(G.union_all(F.collect_set("geom")).alias("geom"))
    plan = stored_rows(plan, "parcel-plan")
    return parcel_overlaps(plan).unionByName(parcel_gaps(plan))


def parcel_plan_faults(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps and enclosed gaps between parcels, where obligations are counted twice or not at all."""
    return parcel_plan_faults_from(Layers(spark, root).parcelle_info.select("geo_parcelle", "geom"))
