"""Spark session helpers: recommended settings and registration of the geometry SQL functions.

Geometry is carried as WKB (``BINARY``) in planar metres. The geometry functions are small Java classes over the
JTS library that ships with Spark (``jts-core`` in Spark's own jar folder). They are compiled from
``clearance/jvm/GeoUdfs.java`` once per source version, added to the session with ``ADD JAR`` (so executors fetch the
jar too) and registered as SQL functions named ``geo_*``. A cluster without a JDK on the driver can pass a prebuilt
jar with ``spark.jars`` (build it with ``python -m clearance.session <out.jar>``); registration then skips compiling.
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import sys
import tempfile
import threading

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_JAVA_SOURCE = os.path.join(os.path.dirname(__file__), "jvm", "GeoUdfs.java")
_JAVA_CLASS = "clearance.geo.GeoUdfs"
_LOCK = threading.Lock()

_BBOX = T.StructType(
    [
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

# SQL name -> (nested Java class, return type)
GEO_FUNCTIONS: dict[str, tuple[str, T.DataType]] = {
    "geo_bbox": ("Bbox", _BBOX),
    "geo_area": ("Area", T.DoubleType()),
    "geo_length": ("Length", T.DoubleType()),
    "geo_is_empty": ("IsEmpty", T.BooleanType()),
    "geo_is_valid": ("IsValid", T.BooleanType()),
    "geo_type": ("GeomType", T.StringType()),
    "geo_force2d": ("Force2D", T.BinaryType()),
    "geo_make_valid": ("MakeValid", T.BinaryType()),
    "geo_polygonal": ("PolygonalPart", T.BinaryType()),
    "geo_buffer": ("Buffer", T.BinaryType()),
    "geo_union_all": ("UnionAll", T.BinaryType()),
    "geo_intersects": ("Intersects", T.BooleanType()),
    "geo_within": ("Within", T.BooleanType()),
    "geo_disjoint": ("Disjoint", T.BooleanType()),
    "geo_intersection": ("Intersection", T.BinaryType()),
    "geo_intersection_polygonal": ("IntersectionPolygonal", T.BinaryType()),
    "geo_intersection_area": ("IntersectionArea", T.DoubleType()),
    "geo_intersection_length": ("IntersectionLength", T.DoubleType()),
    "geo_difference": ("Difference", T.BinaryType()),
    "geo_distance": ("Distance", T.DoubleType()),
    "geo_clip_rect": ("ClipRect", T.BinaryType()),
    "geo_rect": ("Rect", T.BinaryType()),
    "geo_point": ("MakePoint", T.BinaryType()),
    "geo_covers_point": ("CoversPoint", T.BooleanType()),
    "geo_polygons": ("Polygons", T.ArrayType(T.BinaryType())),
    "geo_ends": ("Ends", T.StructType([T.StructField(c, T.DoubleType()) for c in ("x1", "y1", "x2", "y2")])),
    "geo_merge_lines": ("MergeLines", T.BinaryType()),
    "geo_raster_runs": (
        "RasterRuns", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("j", "first", "last")])),
    ),
}


def _spark_jars_dir() -> str:
    import pyspark

    home = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    return os.path.join(home, "jars")


def build_jar(out_path: str | None = None) -> str:
    """Compile the geometry functions into a jar and return its path.

    Without ``out_path`` the jar goes to a folder named after the source hash under the system temp folder, so a
    session reuses an earlier build of the same source. The folder only holds the build artifact.
    """
    with open(_JAVA_SOURCE, "rb") as fh:
        digest = hashlib.sha256(fh.read()).hexdigest()[:16]
    if out_path is None:
        cache = os.path.join(tempfile.gettempdir(), f"clearance-geo-{digest}")
        out_path = os.path.join(cache, "clearance-geo.jar")
        if os.path.exists(out_path):
            return out_path
        os.makedirs(cache, exist_ok=True)
    work = tempfile.mkdtemp(prefix="clearance-javac-")
    classes = os.path.join(work, "classes")
    os.makedirs(classes)
    jars = []
    for pattern in ("spark-sql-api_*.jar", "jts-core-*.jar", "scala-library-*.jar"):
        jars.extend(glob.glob(os.path.join(_spark_jars_dir(), pattern)))
    result = subprocess.run(
        ["javac", "-nowarn", "--release", "17", "-cp", os.pathsep.join(sorted(jars)), "-d", classes, _JAVA_SOURCE],
        capture_output=True,
        text=True,
    )
    if result.returncode != 0:
        raise RuntimeError(f"compiling the geometry functions failed:\n{result.stderr}")
    staged = os.path.join(work, "clearance-geo.jar")
    subprocess.run(["jar", "cf", staged, "-C", classes, "."], check=True, capture_output=True)
    os.replace(staged, out_path) if os.path.dirname(out_path) else shutil.move(staged, out_path)
    shutil.rmtree(work, ignore_errors=True)
    return out_path


def _class_loadable(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.util.Utils.classForName(_JAVA_CLASS, True, False)
        return True
    except Exception:
        return False


def register_geometry(spark: SparkSession) -> SparkSession:
    """Make the ``geo_*`` SQL functions available in this session (idempotent)."""
    with _LOCK:
        if spark.catalog.functionExists("geo_intersection_polygonal"):
            return spark
        if not _class_loadable(spark):
            jar = build_jar()
            spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, dtype) in GEO_FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, f"{_JAVA_CLASS}${cls}", dtype)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, as the cluster names it in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there. When the setting is absent in a local-mode session (a local run or a
    test) a fresh folder under the system temp folder is used and recorded in the session. A cluster session must
    name a shared folder: executors on other machines cannot read a folder local to the driver.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors (HDFS, S3, ...)")
        configured = tempfile.mkdtemp(prefix="clearance-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the session's shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: AQE with skew-join splitting, UTC timestamps, no UI.

    Python call-site capture for error messages is off: it costs several JVM round trips per column expression
    while the (large) job plans are built.
    """
    return {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # geometry rows are small in bytes but costly to overlay: let coalescing stop at small partitions so the
        # overlay stages keep their parallelism (large inputs still coalesce to the advisory size)
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "clearance") -> SparkSession:
    """Create (or reuse) a session with the recommended settings and geometry functions registered."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return register_geometry(spark)


if __name__ == "__main__":
    print(build_jar(sys.argv[1] if len(sys.argv) > 1 else None))
