"""Network-manager reference list: ids, names, status and postal address.

The list is kept as a CSV file with a header and read with a declared schema. ``network_managers`` derives the list
the layers imply (road managers by name, plus the electricity and rail managers by id), so a department can start
from its own data and complete the addresses by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.functions import rules
from clearance.plans.networks import road_managers_from
from clearance.sources.layers import Layers

MANAGER_SCHEMA = T.StructType([
    T.StructField("id_gest", T.LongType()), T.StructField("nom_gest", T.StringType()),
    T.StructField("statut", T.StringType()), T.StructField("adresse", T.StringType()),
])

# Managers of the electricity and rail networks by id: transmission, distribution, and the two rail gauges.
NETWORK_MANAGERS = [
    (rules.TRANSMISSION_MANAGER, "RTE", "privé"),
    (rules.DISTRIBUTION_MANAGER, "Enedis", "privé"),
    (15, "SNCF", "Etat"),
    (18, "SNCF", "Etat"),
]


def read_managers(spark: SparkSession, path: str) -> DataFrame:
    """Read a manager reference CSV (header ``id_gest,nom_gest,statut,adresse``) with its declared schema."""
    return spark.read.schema(MANAGER_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def write_managers(df: DataFrame, path: str) -> None:
    df.select(*MANAGER_SCHEMA.fieldNames()).coalesce(1).write.mode("errorifexists").option("header", True).csv(path)


def network_managers(spark: SparkSession, root: str) -> DataFrame:
    """Manager list implied by the layers: road managers get ids above the fixed network-manager ids."""
    fixed = spark.createDataFrame(
        [(int(i), n, s, None) for i, n, s in NETWORK_MANAGERS], MANAGER_SCHEMA
    )
    roads = road_managers_from(Layers(spark, root).troncon_de_route)
    base = max(i for i, _, _ in NETWORK_MANAGERS) + 1
    roads = roads.select((F.col("id_gest") + F.lit(base)).alias("id_gest"), "nom_gest", "statut", "adresse")
    return fixed.unionByName(roads)
