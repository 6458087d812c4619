"""Declared schemas of the input layers and their Parquet readers.

A layer is a table with one ``geom`` column of WKB in planar metres (Lambert-93, SRID 2154). Every layer lives in
``<root>/<name>.parquet``. Reading with the declared schema (instead of inferring it) makes a missing or retyped
column fail at read time and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.functions import geometry as G

SRID = 2154

S, I, L, D, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BinaryType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LAYER_SCHEMAS: dict[str, T.StructType] = {
    "geo_commune": _schema(("geo_commune", S), ("idu", S), ("tex2", S), ("geom", B)),
    "parcelle_info": _schema(
        ("geo_parcelle", S), ("comptecommunal", S), ("proprietaire", S), ("adresse", S), ("codecommune", S),
        ("geom", B),
    ),
    "result_final": _schema(("id", L), ("insee", S), ("comptecommunal", S), ("geom", B)),
    "old200m": _schema(("fid", L), ("geom", B)),
    "zonage_global": _schema(("gid", L), ("insee", S), ("libelle", S), ("typezone", S), ("geom", B)),
    "bd_foret": _schema(("id", S), ("code_tfv", S), ("tfv", S), ("geom", B)),
    "reseau_aerien_ore": _schema(("id", S), ("tension", S), ("geom", B)),
    "ligne_electrique": _schema(("cleabs", S), ("voltage", S), ("etat_de_l_objet", S), ("geom", B)),
    "troncon_de_voie_ferree": _schema(
        ("cleabs", S), ("nature", S), ("largeur", S), ("nombre_de_voies", I), ("etat_de_l_objet", S),
        ("date_modification", TS), ("geom", B),
    ),
    "troncon_de_route": _schema(
        ("cleabs", S), ("nature", S), ("importance", S), ("acces_vehicule_leger", S),
        ("cpx_toponyme_route_nommee", S), ("cpx_numero", S), ("cpx_classement_administratif", S),
        ("cpx_gestionnaire", S), ("nombre_de_voies", I), ("largeur_de_chaussee", D), ("etat_de_l_objet", S),
        ("date_modification", TS), ("geom", B),
    ),
    "adresse": _schema(
        ("ID_ADR", S), ("NUMERO", S), ("REP", S), ("NOM_VOIE", S), ("INSEE_COM", S), ("NOM_COM", S),
        ("POSITION", S), ("geom", B),
    ),
    "lien_adresse_parcelle": _schema(("IDU", S), ("ID_ADR", S), ("geom", B)),
}

# Geometry kind each layer must hold (JTS type names), used by the quality report.
POLYGONAL = ("Polygon", "MultiPolygon")
LINEAR = ("LineString",)
LAYER_KINDS: dict[str, tuple[str, ...]] = {
    "geo_commune": POLYGONAL,
    "parcelle_info": POLYGONAL,
    "result_final": POLYGONAL,
    "old200m": POLYGONAL,
    "zonage_global": POLYGONAL,
    "bd_foret": POLYGONAL,
    "reseau_aerien_ore": LINEAR,
    "ligne_electrique": LINEAR,
    "troncon_de_voie_ferree": LINEAR,
    "troncon_de_route": LINEAR,
    "lien_adresse_parcelle": LINEAR,
    "adresse": ("Point",),
}


def layer_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input layer with its declared schema; the geometry column carries SRID metadata."""
    df = spark.read.schema(LAYER_SCHEMAS[name]).parquet(layer_path(root, name))
    return df.withMetadata("geom", {"srid": SRID})


def with_bbox(df: DataFrame, geom: str = "geom", name: str = "bbox") -> DataFrame:
    """Add the bounding box struct (xmin, ymin, xmax, ymax) of a geometry column, computed once."""
    return df.withColumn(name, G.bbox(geom))


class Layers:
    """The input layers of one data root, read lazily with their declared schemas.

    Each layer is read once per ``Layers`` object and the same DataFrame is handed out on every access, so a job
    that uses a layer in several branches lists its files once.
    """

    def __init__(self, spark: SparkSession, root: str):
        from clearance.session import register_geometry

        self.spark = register_geometry(spark)
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in LAYER_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_layer(self.spark, self.root, name)
        return self._read[name]


def commune_code(geo_parcelle: str = "geo_parcelle", codecommune: str = "codecommune"):
    """INSEE code of a parcel's commune: department (first 2 characters of the parcel id) + commune number."""
    return F.concat(F.substring(F.col(geo_parcelle), 1, 2), F.col(codecommune))


def commune_codes(communes: DataFrame) -> DataFrame:
    """The codes of all communes of a layer, in column ``insee``."""
    return communes.select(F.col("geo_commune").alias("insee"))
