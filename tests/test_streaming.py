import tempfile

import pytest
from pyspark.sql import functions as F

from clearance.operators.latest import latest_by_key
from clearance.sources.layers import Layers
from clearance.streaming.road_updates import run_road_update_stream, run_stream_obligation_refresh


def _deliveries(spark, root, n=3):
    roads = Layers(spark, root).troncon_de_route
    out = tempfile.mkdtemp(prefix="clearance-deliveries-")
    part = F.pmod(F.xxhash64(*[F.col(c) for c in roads.columns]), F.lit(n))
    roads.repartition(n, part).write.mode("overwrite").parquet(out + "/d")
    return roads, out


def _key(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_road_stream_equals_latest_and_resumes(spark, odd):
    roads, base = _deliveries(spark, odd)
    held = run_road_update_stream(spark, base + "/d", base + "/held", base + "/ckpt", max_files_per_trigger=1)
    cols = ["cleabs", "date_modification"]
    want = latest_by_key(roads).collect()
    assert _key(held.collect(), cols) == _key(want, cols)
    # restarting from the checkpoint with nothing new changes nothing
    again = run_road_update_stream(spark, base + "/d", base + "/held", base + "/ckpt", max_files_per_trigger=1)
    assert _key(again.collect(), cols) == _key(want, cols)


def test_stream_refresh_in_a_session_without_geometry_functions(spark, sf0001):
    """The stream starts before anything has registered the functions, as in a session that runs nothing else."""
    _, base = _deliveries(spark, sf0001, n=2)
    fresh = spark.newSession()
    assert not fresh.catalog.functionExists("geo_bbox")
    got = run_stream_obligation_refresh(fresh, sf0001, base + "/d", base + "/held", base + "/obl", base + "/ckpt",
                                        max_files_per_trigger=1)
    assert got.count() > 0
