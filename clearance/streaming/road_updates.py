"""Road deliveries read as a stream.

Deliveries arrive as Parquet files in a folder, in any order and batch split, with repeats and late (older) rows.
Each micro-batch is merged into the held road table (newest ``date_modification`` per ``cleabs`` wins), whose snapshots
are numbered after the batches. A replayed batch finds its snapshot and does nothing, so a restart from the checkpoint
neither loses nor double-counts a delivery, and no late row is dropped for being late: lateness only decides which
version wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.operators.latest import latest_by_key, upsert_latest
from clearance.operators.spatial import spatial_join
from clearance.operators.writes import list_versions, publish_partitioned, read_latest_version, read_partitioned, stored_rows, write_version
from clearance.plans.networks import NETWORK_CELL
from clearance.plans.roads import ROAD_COLUMNS, road_obligations_from
from clearance.sources.layers import LAYER_SCHEMAS, Layers

ROAD_SCHEMA = LAYER_SCHEMAS["troncon_de_route"]
REFRESH_COLUMNS = [
    "insee", "cleabs", "geo_parcelle", "comptcom_prop", "nom_prop", "adresse_prop", "surface_m2", "gestionnaire",
]
HELD_COLUMNS = [
    "cleabs", "acces_vehicule_leger", "cpx_classement_administratif", "cpx_gestionnaire", "nombre_de_voies",
    "largeur_de_chaussee", "date_modification", "geom",
]


def merged_roads(spark: SparkSession, batch: DataFrame, held_root: str) -> DataFrame:
    """The held road table after a batch of deliveries."""
    held = read_latest_version(spark, held_root, ROAD_SCHEMA)
    merged = latest_by_key(batch) if held is None else upsert_latest(held, batch)
    return merged.select(ROAD_SCHEMA.fieldNames())


def merge_batch(spark: SparkSession, batch: DataFrame, held_root: str, batch_id: int) -> None:
    """Merge one micro-batch into the held table (nothing when the batch has already committed)."""
    if batch_id not in list_versions(spark, held_root):
        write_version(merged_roads(spark, batch, held_root), held_root, batch_id)


def run_deliveries(spark: SparkSession, source_dir: str, checkpoint: str, each: Callable[[DataFrame, int], None],
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start a stream that hands every batch of road deliveries and its number to ``each``; returns the query."""
    reader = spark.readStream.schema(ROAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(source_dir).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def held_roads(spark: SparkSession, held_root: str) -> DataFrame:
    """Current held road table (standard columns)."""
    held = read_latest_version(spark, held_root, ROAD_SCHEMA)
    return (spark.createDataFrame([], ROAD_SCHEMA) if held is None else held).select(*HELD_COLUMNS)


def run_road_update_stream(spark: SparkSession, source_dir: str, held_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery available now, then return the held road table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, held_root, batch_id)

    run_deliveries(spark, source_dir, checkpoint, each, max_files_per_trigger).awaitTermination()
    return held_roads(spark, held_root)


def refresh_obligations_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, held_root: str,
                              obligations_path: str) -> None:
    """Merge a delivery batch, then recompute road obligations for the communes it touches (old and new shapes).

    Only these communes' partitions of the obligation table are replaced. The held-road snapshot is written last and marks
    the batch done; a batch stopped before it is computed again, with the same result.
    """
    if batch_id in list_versions(spark, held_root):
        return
    # a stream runs in a copy of the session made at its start, which lacks functions and settings added later
    incoming = stored_rows(batch.select(*ROAD_SCHEMA.fieldNames()), "delivery", spark)
    shapes = incoming.select("geom")
    before = read_latest_version(spark, held_root, ROAD_SCHEMA)
    if before is not None:
        shapes = shapes.unionByName(before.join(incoming.select("cleabs").distinct(), "cleabs", "left_semi").select("geom"))
    lay = Layers(spark, root)
    communes = lay.geo_commune
    touched = stored_rows(spatial_join(
        communes.select(F.col("geo_commune").alias("insee"), F.col("geom").alias("c_geom")),
        shapes.select(F.col("geom").alias("s_geom")), cell=NETWORK_CELL, left_geom="c_geom", right_geom="s_geom", large=["c_geom"],
    ).select("insee").distinct(), "touched-communes")
    current = stored_rows(merged_roads(spark, incoming, held_root), "current-roads")
    chosen = communes.join(touched.withColumnRenamed("insee", "geo_commune"), "geo_commune", "left_semi")
    obligations = road_obligations_from(current, lay.old200m, chosen, lay.parcelle_info)
    publish_partitioned(obligations, obligations_path, ROAD_COLUMNS, touched)
    write_version(current, held_root, batch_id)


def run_stream_obligation_refresh(spark: SparkSession, root: str, source_dir: str, held_root: str,
                                  obligations_path: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the road obligation table current from streamed road deliveries; return its final rows (no ids)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_obligations_batch(spark, batch, batch_id, root, held_root, obligations_path)

    run_deliveries(spark, source_dir, checkpoint, each, max_files_per_trigger).awaitTermination()
    return read_partitioned(spark, obligations_path, ROAD_COLUMNS).select(*REFRESH_COLUMNS)
