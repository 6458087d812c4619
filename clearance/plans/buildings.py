"""Building-clearing obligations: result zones cut by the cadastral parcels of their commune.

One job over all communes: the zones (``result_final``) and the parcels are joined on (department, commune number,
grid cell), so each commune's work stays in its own partitions; the overlay keeps the polygonal part of each
zone∩parcel piece, the obliged party's name comes from a deterministic account lookup, its legal status from the
ordered rules, and the planning situation from the urban zones touching the zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.functions import geometry as G
from clearance.functions import rules
from clearance.operators.keys import with_serial
from clearance.operators.spatial import spatial_join
from clearance.plans.owners import owner_lookup_from
from clearance.plans.zones import has_geometry, situation_expr, zoning_union_per_key
from clearance.sources.layers import Layers, commune_codes

BUILDING_COLUMNS = [
    ("id_obligation", T.LongType()), ("insee", T.StringType()), ("geom", T.BinaryType()),
    ("situation", T.StringType()), ("comptcom_prop", T.StringType()), ("nom_prop", T.StringType()),
    ("adresse_prop", T.StringType()), ("obl_comptcom", T.StringType()), ("obl_nom", T.StringType()),
    ("obl_adresse", T.StringType()), ("obl_id_adresse", T.StringType()), ("obl_statut", T.StringType()),
    ("surface_m2", T.DoubleType()), ("geo_parcelle", T.StringType()), ("id_bati", T.LongType()),
]

PARCEL_CELL = 250.0
ZONING_CELL = 500.0


def building_pieces(results: DataFrame, parcels: DataFrame, zoning: DataFrame, zoning_present: bool,
                    cell: float = PARCEL_CELL, keep_failed: bool = False) -> DataFrame:
    """Positive-area pieces zone∩parcel with situation, before owner lookup (no surrogate key yet).

    A pair whose overlay fails has no piece; with ``keep_failed`` it stays, with a null geometry.
    """
    r = results.where(F.col("geom").isNotNull()).select(
        F.col("id").alias("r_id"), "insee", F.col("comptecommunal").alias("obl_comptcom"),
        F.col("geom").alias("r_geom"),
        F.expr("right(insee, 3)").alias("r_code"), F.expr("left(insee, 2)").alias("r_dept"),
    )
    if zoning_present:
        zu = zoning_union_per_key(r, "r_id", "r_geom", zoning, ZONING_CELL)
        r = r.join(zu, "r_id", "left")
    else:
        r = r.withColumn("zoning_union", F.lit(None).cast("binary"))
    p = parcels.where(F.col("geom").isNotNull()).select(
        "geo_parcelle", F.col("comptecommunal").alias("comptcom_prop"), F.col("proprietaire").alias("nom_prop"),
        F.col("codecommune").alias("p_code"), F.substring("geo_parcelle", 1, 2).alias("p_dept"),
        F.col("geom").alias("p_geom"),
    )
    pairs = spatial_join(r, p, cell=cell, left_geom="r_geom", right_geom="p_geom", predicate="bbox",
                         on=[("r_code", "p_code"), ("r_dept", "p_dept")])
    pieces = G.with_columns_once(pairs, {"geom": G.intersection_polygonal("r_geom", "p_geom")})
    pieces = G.with_columns_once(pieces, {"surface_m2": G.area("geom")})
    pieces = pieces.where((F.col("surface_m2") > 0) | (F.lit(keep_failed) & F.col("geom").isNull()))
    return pieces.withColumn("situation", situation_expr("geom", "zoning_union", zoning_present)).select(
        "insee", "geom", "situation", "comptcom_prop", "nom_prop", "obl_comptcom", "surface_m2", "geo_parcelle"
    )


def building_obligations_from(results: DataFrame, parcels: DataFrame, zoning: DataFrame,
                              zoning_present: bool | None = None, owners: DataFrame | None = None,
                              addresses: DataFrame | None = None, keep_failed: bool = False) -> DataFrame:
    """The building obligation table (standard columns). ``addresses`` (comptecommunal, obl_adresse) fills the
    obliged party's postal address when given; otherwise it stays null. ``keep_failed``: see ``building_pieces``."""
    if zoning_present is None:
        zoning_present = has_geometry(zoning)
    pieces = building_pieces(results, parcels, zoning, zoning_present, keep_failed=keep_failed)
    if owners is None:
        owners = owner_lookup_from(parcels.select("comptecommunal", "geo_parcelle", "proprietaire"))
    names = owners.select(F.col("comptecommunal").alias("obl_comptcom"), F.col("proprietaire").alias("obl_nom"))
    if addresses is not None:
        adr = addresses.select(F.col("comptecommunal").alias("obl_comptcom"), "obl_adresse")
        obliged = names.join(adr, "obl_comptcom", "full")
    else:
        obliged = names.withColumn("obl_adresse", F.lit(None).cast("string"))
    # one join on the account, which adaptive execution can split where an account holds many zones
    out = pieces.join(obliged, "obl_comptcom", "left")
    out = out.withColumn("obl_statut", rules.owner_status(F.col("obl_nom")))
    out = out.withColumn("adresse_prop", F.lit(None).cast("string"))
    out = out.withColumn("obl_id_adresse", F.lit(None).cast("string"))
    out = out.withColumn("id_bati", F.lit(None).cast("long"))
    out = with_serial(out, "id_obligation")
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in BUILDING_COLUMNS])


def building_obligations(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Compute the building obligation table and write it to ``out_root/building_obligations``, partitioned by
    ``insee``: the communes computed replace their own partitions, other communes keep theirs. Returns the table as
    written. Without ``out_root`` it goes to a fresh folder under the session's checkpoint folder."""
    from clearance.operators.writes import publish_partitioned
    from clearance.session import scratch_path

    lay = Layers(spark, root)
    out = building_obligations_from(lay.result_final, lay.parcelle_info, lay.zonage_global)
    out_root = (out_root or scratch_path(spark, "building-obligations")).rstrip("/")
    return publish_partitioned(out, f"{out_root}/building_obligations", BUILDING_COLUMNS, commune_codes(lay.geo_commune))


def read_building_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The building obligation table written under ``out_root``, with its declared columns."""
    from clearance.operators.writes import read_partitioned

    return read_partitioned(spark, f"{out_root.rstrip('/')}/building_obligations", BUILDING_COLUMNS).select(
        *[n for n, _ in BUILDING_COLUMNS]
    )
