"""Input quality: read every layer with its declared schema, flag bad rows, count problems per layer and reason."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.writes import write_table
from clearance.plans.zones import row_key
from clearance.sources.layers import LAYER_KINDS, LAYER_SCHEMAS, Layers, with_bbox

# layers checked at the same time: each holds its flagged rows persisted while its two tables are written
CONCURRENT_LAYERS = 4

REASONS = ["null_geometry", "empty_geometry", "wrong_type", "invalid", "repeated_row", "repeated_key", "null_key"]


def judged_rows(df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Distinct rows of a layer with their copy count ``n_copies`` and one boolean column per reason a row alone can give.

    Rows are grouped by their full content first (a shuffle of the layer once); every later step works on the
    distinct rows and their counts, so a row delivered many times is never gathered in one task.
    """
    key = df.columns[0]
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    gtype = G.geom_type("geom")
    polygonal = gtype.isin("Polygon", "MultiPolygon")
    return distinct.select(
        *df.columns, "n_copies", row_key(df.columns).alias("_row"),
        F.col("geom").isNull().alias("null_geometry"),
        F.coalesce(G.is_empty("geom"), F.lit(False)).alias("empty_geometry"),
        (F.col("geom").isNotNull() & ~F.coalesce(gtype.isin(list(kinds)), F.lit(False))).alias("wrong_type"),
        F.coalesce(polygonal & ~G.is_valid("geom"), F.lit(False)).alias("invalid"),
        F.col(key).isNull().alias("null_key"),
    )


def with_repeated_keys(flagged: DataFrame, key: str) -> DataFrame:
    """``judged_rows`` with the flag ``repeated_key``: of several rows with one key the first stays, a sound one where
    there is any, and only the others are faulty."""
    unsound = F.col("null_geometry") | F.col("empty_geometry") | F.col("wrong_type") | F.col("invalid")
    place = F.struct(unsound.alias("unsound"), F.col("_row").alias("row"))
    first = flagged.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(place).alias("_first"))
    return flagged.join(first, key, "left").withColumn(
        "repeated_key", F.coalesce(place != F.col("_first"), F.lit(False))
    ).drop("_first", "_row")


def layer_counts(name: str, quarantine: DataFrame) -> DataFrame:
    """Problem counts of one layer from its quarantine rows (every row with at least one reason).

    Rows without a reason occur once, so the quarantine alone holds everything that is counted.
    """
    def has(reason: str) -> Column:
        return F.array_contains("reasons", reason)

    aggs = [
        F.sum(F.when(has(r), F.col("n_copies")).otherwise(0)).alias(r)
        for r in ("null_geometry", "empty_geometry", "wrong_type", "invalid", "null_key")
    ]
    aggs.append(F.sum(F.col("n_copies") - 1).alias("repeated_row"))
    # variants of a key beyond the first: one per extra distinct row sharing the key
    aggs.append(F.sum(F.when(has("repeated_key"), 1).otherwise(0)).alias("repeated_key"))
    t = quarantine.agg(*aggs)
    stack = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in REASONS)
    out = t.selectExpr(f"stack({len(REASONS)}, {stack}) as (reason, n_rows)")
    return out.select(F.lit(name).alias("layer"), "reason", "n_rows").where(F.col("n_rows") > 0)


def _reasons(flagged: DataFrame) -> Column:
    listed = [F.when(F.col(r), F.lit(r)) for r in REASONS if r != "repeated_row"]
    listed.append(F.when(F.col("n_copies") > 1, F.lit("repeated_row")))
    return F.filter(F.array(*listed), lambda x: x.isNotNull())


def layer_quality_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Problem counts per (layer, reason), after writing the quarantine and the clean layers under ``out_root``.

    Per layer, ``out_root/quarantine/<layer>`` receives the distinct bad rows (text columns as JSON, geometry, first
    column as ``key``, reasons, copy count) and ``out_root/clean/<layer>`` the good rows with their bounding boxes,
    each as a new snapshot (see ``write_table``). A repeated row is clean once; its copies are in the quarantine. The
    counts are read back from the written quarantine. The flagged rows are persisted for the two writes, so each layer is shuffled once. Without ``out_root`` the tables
    go to a fresh folder under the session's checkpoint folder.
    """
    from clearance.operators.writes import read_latest_version
    from clearance.session import scratch_path

    out_root = (out_root or scratch_path(spark, "layer-quality")).rstrip("/")
    lay = Layers(spark, root)

    def check(name: str) -> DataFrame:
        fields = LAYER_SCHEMAS[name].fieldNames()
        # both sides of the join over keys read the judged rows, whose shapes are costly to test
        judged = judged_rows(lay.read(name), LAYER_KINDS[name]).persist(StorageLevel.MEMORY_AND_DISK)
        flagged = with_repeated_keys(judged, fields[0])
        tagged = flagged.withColumn("reasons", _reasons(flagged)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = tagged.where(F.size("reasons") > 0).select(
                F.lit(name).alias("layer"), F.to_json(F.struct(*[c for c in fields if c != "geom"])).alias("row"),
                "geom", F.col(fields[0]).cast("string").alias("key"), "reasons", "n_copies",
            )
            write_table(bad, f"{out_root}/quarantine/{name}")
            clean = tagged.where(F.size(F.array_remove("reasons", "repeated_row")) == 0).select(*fields)
            write_table(with_bbox(clean), f"{out_root}/clean/{name}")
        finally:
            tagged.unpersist(blocking=True)
            judged.unpersist(blocking=True)
        return layer_counts(name, read_latest_version(spark, f"{out_root}/quarantine/{name}"))

    # the layers are independent: their jobs are submitted from a few threads and run side by side
    with ThreadPoolExecutor(max_workers=CONCURRENT_LAYERS) as pool:
        reports = list(pool.map(check, LAYER_SCHEMAS))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
