from collections import Counter

import pytest
from pyspark.sql import functions as F

from clearance.functions import geometry as G
from clearance.operators.writes import read_latest_version
from clearance.plans import quality
from clearance.sources.layers import LAYER_KINDS, LAYER_SCHEMAS, Layers


def _expected(spark, root):
    """Counts per (layer, reason) worked out row by row on the driver (small inputs only)."""
    lay = Layers(spark, root)
    want, distinct_good = {}, {}
    for name in LAYER_SCHEMAS:
        df = lay.read(name)
        cols = df.columns
        rows = df.select(*cols, G.geom_type("geom").alias("_t"), G.is_empty("geom").alias("_e"),
                         G.is_valid("geom").alias("_v")).collect()
        copies = Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r[:len(cols)])
                         for r in rows)
        extra = {}
        for r in rows:
            extra[tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r[:len(cols)])] = r
        variants = Counter(k[0] for k in copies if k[0] is not None)
        counts = Counter()
        good = set()
        for k, n in copies.items():
            r = extra[k]
            flags = {
                "null_geometry": r.geom is None,
                "empty_geometry": bool(r._e),
                "wrong_type": r.geom is not None and r._t not in LAYER_KINDS[name],
                "invalid": r._t in ("Polygon", "MultiPolygon") and r._v is False,
                "null_key": k[0] is None,
            }
            for reason, hit in flags.items():
                if hit:
                    counts[reason] += n
            counts["repeated_row"] += n - 1
            if not any(flags.values()):
                good.add(k[0])
        counts["repeated_key"] = sum(v - 1 for v in variants.values() if v > 1)
        for reason, n in counts.items():
            if n > 0:
                want[(name, reason)] = n
        distinct_good[name] = good
    return want, distinct_good


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_quality_report_counts_and_tables(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    out = str(tmp_path / "quality")
    got = {(r.layer, r.reason): r.n_rows for r in quality.layer_quality_report(spark, root, out).collect()}
    want, good = _expected(spark, root)
    assert got == want
    for name in LAYER_SCHEMAS:
        clean = read_latest_version(spark, f"{out}/clean/{name}")
        # every key with a sound row is there, once
        assert sorted(r[0] for r in clean.select(clean.columns[0]).collect()) == sorted(good[name])
        assert "bbox" in clean.columns
        bad = read_latest_version(spark, f"{out}/quarantine/{name}")
        assert bad.where(F.size("reasons") == 0).count() == 0


def test_quality_report_reruns_into_new_snapshots(spark, sf0001, tmp_path):
    from clearance.operators.writes import list_versions

    out = str(tmp_path / "quality")
    first = sorted(quality.layer_quality_report(spark, sf0001, out).collect())
    second = sorted(quality.layer_quality_report(spark, sf0001, out).collect())
    assert first == second
    assert list_versions(spark, f"{out}/quarantine/parcelle_info") == [0, 1]
