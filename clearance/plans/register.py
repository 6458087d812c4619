"""What must be cleared across all kinds of obligations: by parcel and party, and by commune with each piece counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.dissolve import union_area
from clearance.operators.latest import latest_by_key
from clearance.operators.spatial import pieces_in_cells
from clearance.operators.writes import stored_rows
from clearance.plans.buildings import building_obligations_from
from clearance.plans.linear import linear_obligations_from
from clearance.plans.roads import road_obligations_from
from clearance.sources.layers import Layers

KINDS = ("building", "linear", "road")
#: Areas (m²) up to this come from rounding at parcel borders.
LEAST_M2 = 0.01
PARCEL_CELL, COMMUNE_CELL = 1000.0, 500.0


class CurrentLayers(Layers):
    """The layers with one row per road and railway segment, the newest delivered.

    These two are stored when first read: line ids are given by a table's row order, which must not change later.
    """

    def read(self, name: str) -> DataFrame:
        first_time = name not in self._read
        layer = super().read(name)
        if first_time and name in ("troncon_de_route", "troncon_de_voie_ferree"):
            layer = self._read[name] = stored_rows(latest_by_key(layer), f"current-{name}")
        return layer


def current_obligations(lay: Layers) -> DataFrame:
    """All obligation rows with the party that must clear: ``kind, geo_parcelle, party, party_name, statut, geom``."""
    owner = [F.col("obl_comptcom").alias("party"), F.col("obl_nom").alias("party_name"), F.col("obl_statut").alias("statut")]
    manager = [F.col("gestionnaire").alias("party"), F.col("gestionnaire").alias("party_name"), F.lit(None).cast("string").alias("statut")]
    kinds = {
        "building": (building_obligations_from(lay.result_final, lay.parcelle_info, lay.zonage_global), owner),
        "linear": (linear_obligations_from(lay), manager),
        "road": (road_obligations_from(lay.troncon_de_route, lay.old200m, lay.geo_commune, lay.parcelle_info), manager),
    }
    b, li, r = (df.select(F.lit(kind).alias("kind"), "geo_parcelle", *party, "geom") for kind, (df, party) in kinds.items())
    return b.unionByName(li).unionByName(r)


def parcel_obligation_register_from(obligations: DataFrame) -> DataFrame:
    """Per parcel, kind and party, the area to clear; land listed by several rows of one party counts once."""
    keys = ["geo_parcelle", "kind", "party", "party_name", "statut"]
    areas = union_area(obligations, keys, "geom", cell=PARCEL_CELL, out="surface_m2")
    return areas.where(F.col("surface_m2") > LEAST_M2).select(*keys, "surface_m2")


def parcel_obligation_register(spark: SparkSession, root: str) -> DataFrame:
    """Who must clear how much of every parcel, across buildings, power lines, railways and roads."""
    return parcel_obligation_register_from(current_obligations(CurrentLayers(spark, root)))


def commune_clearing_footprint_from(obligations: DataFrame, communes: DataFrame, cell: float = COMMUNE_CELL) -> DataFrame:
    """Per commune, the land inside the obligations of each kind, of any kind, and of two kinds at least.

    Both the obligations and the communes are cut along a grid. Within a cell, the shapes of one kind are united; the
    commune's part of the cell is then held against these three unions, and the areas of the cells add up. So neither a
    large commune nor a dense one makes a large union. Land outside a commune never counts for it.
    """
    shapes = obligations.where(F.col("geom").isNotNull()).groupBy("kind", F.md5("geom").alias("_d")).agg(F.first("geom").alias("geom"))
    parts = pieces_in_cells(shapes.select("kind", "geom"), "geom", cell)
    united = parts.groupBy("gx", "gy").agg(
        *[G.union_all(F.collect_list(F.when(F.col("kind") == kind, F.col("geom")))).alias(f"_{kind}") for kind in KINDS]
    )
    land = pieces_in_cells(communes.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom")), "c_geom", cell)
    here = land.join(united, ["gx", "gy"])
    here = G.with_columns_once(here, {kind: G.intersection_polygonal("c_geom", f"_{kind}") for kind in KINDS})
    here = here.select("insee", *KINDS)
    every_kind = G.intersection(G.intersection(*KINDS[:2]), KINDS[2])
    areas = {f"{kind}_m2": F.coalesce(G.area(kind), F.lit(0.0)) for kind in KINDS}
    areas |= {"total_m2": F.coalesce(G.area(G.union_all(F.array(*KINDS))), F.lit(0.0)), "_all": F.coalesce(G.area(every_kind), F.lit(0.0))}
    here = G.with_columns_once(here, areas)
    # land of two kinds is counted twice by the kinds, land of all three three times
    shared = sum((F.col(f"{kind}_m2") for kind in KINDS), F.lit(0.0)) - F.col("total_m2") - F.col("_all")
    here = here.withColumn("shared_m2", F.greatest(shared, F.lit(0.0)))
    columns = [*(f"{kind}_m2" for kind in KINDS), "total_m2", "shared_m2"]
    sums = here.groupBy("insee").agg(*[F.sum(c).alias(c) for c in columns])
    out = communes.select(F.col("geo_commune").alias("insee")).join(sums, "insee", "left")
    return out.select("insee", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in columns])


def commune_clearing_footprint(spark: SparkSession, root: str) -> DataFrame:
    """How much land must really be cleared in each commune, each piece counted once however many obligations cover it."""
    lay = CurrentLayers(spark, root)
    return commune_clearing_footprint_from(current_obligations(lay), lay.geo_commune)
