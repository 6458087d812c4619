"""Table writes: per-commune partitioned obligation tables and versioned snapshots of held tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearance.operators.keys import with_serial
from clearance.session import scratch_path

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitioned(df: DataFrame, path: str, partition: str = "insee", serial: str | None = None) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite: communes absent from ``df`` keep their files, so one commune can be recomputed
    without touching the others. Rows are shuffled with a ``rebalance`` hint on ``partition``: a commune's rows stay
    together where they fit one task (few files per commune), while adaptive execution splits a commune holding a
    large share of the rows over several tasks instead of one writer.

    ``serial`` names a BIGINT key that the rows get in the very stage that writes them, above all keys the table holds:
    a task that runs again writes its rows and their keys anew, and no other task has seen the old ones.
    """
    rows = df.hint("rebalance", partition)
    if serial:
        rows = with_serial(rows.drop(serial), serial, _next_serial(df.sparkSession, path, serial))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _partitioned_reader(spark: SparkSession) -> DataFrameReader:
    """A reader for tables of many partitions, whose folders are listed by a few tasks per core.

    By default Spark starts a task for each folder, and with thousands of communes every read waits for them. A value
    that the session sets itself is left alone.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    return spark.read


def _next_serial(spark: SparkSession, path: str, serial: str) -> int:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    highest = _partitioned_reader(spark).schema(f"{serial} long").parquet(path).agg(F.max(serial)).first()[0]
    return 0 if highest is None else highest + 1


def empty_partitions(spark: SparkSession, path: str, values: DataFrame, columns, partition: str = "insee") -> None:
    """Replace the partitions named in ``values`` by empty ones, where the table at ``path`` holds rows of them.

    For partitions computed anew that came out without rows, which ``write_partitioned`` cannot replace.
    """
    stale = read_partitioned(spark, path, columns).select(partition).distinct().join(values, partition, "left_semi")
    none = spark.createDataFrame([], T.StructType([T.StructField(n, t) for n, t in columns if n != partition]))
    for row in stale.collect():
        none.write.mode("overwrite").parquet(f"{path}/{partition}={row[0]}")


def read_partitioned(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a partitioned table with its declared (name, type) columns.

    The declared schema keeps partition values as written: a commune code such as '04001' stays a string instead of
    being inferred as the number 4001.
    """
    schema = T.StructType([T.StructField(n, t, True) for n, t in columns])
    return _partitioned_reader(spark).schema(schema).parquet(path)


def stored_rows(df: DataFrame, name: str, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and return the written table.

    For rows that several branches read, and for rows that are numbered: a lost task of theirs is read again, not
    computed again, so nothing about them changes. The table belongs to ``session``, by default to that of ``df``.
    """
    session = session or df.sparkSession
    path = scratch_path(session, name)
    df.write.parquet(path)
    return session.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table as the next snapshot under ``path`` (see ``write_next_version``); nothing is replaced."""
    write_next_version(df, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder name) of committed snapshots under ``root``: folders ``v=<n>-<tag>`` with ``_SUCCESS``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append((int(name[2:].split("-")[0]), name))
    return sorted(out)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot numbers of a held table."""
    return sorted({v for v, _ in _committed_snapshots(spark, root)})


def read_latest_version(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    snaps = _committed_snapshots(spark, root)
    if not snaps:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{snaps[-1][1]}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write snapshot ``version`` of a held table into a new folder of its own.

    A snapshot counts only once Spark's commit has written its ``_SUCCESS`` marker; a folder left by a run stopped
    mid-write is never read and never reused, so nothing is overwritten or deleted.
    """
    import uuid

    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/v={version}-{uuid.uuid4().hex[:8]}")


def write_next_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next snapshot of a held table; earlier snapshots are left in place."""
    versions = list_versions(df.sparkSession, root)
    n = versions[-1] + 1 if versions else 0
    write_version(df, root, n)
    return n


def publish_partitioned(df: DataFrame, path: str, columns, computed: DataFrame, serial: str = "id_obligation",
                        partition: str = "insee") -> DataFrame:
    """Write ``df`` partitioned by ``partition`` and return the table read back, with its (name, type) ``columns``.

    The partitions named in ``computed`` are replaced, also by nothing; all others keep their rows and keys. Rows get
    their ``serial`` while they are written, so the keys returned are those later readers see.
    """
    spark = df.sparkSession
    before = _next_serial(spark, path, serial)
    write_partitioned(df, path, partition, serial)
    table = read_partitioned(spark, path, columns).select(*[n for n, _ in columns])
    if before:
        fresh = table.where(F.col(serial) >= before).select(partition).distinct()
        empty_partitions(spark, path, computed.select(partition).join(fresh, partition, "left_anti"), columns, partition)
        table = read_partitioned(spark, path, columns).select(*[n for n, _ in columns])
    return table


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next snapshot of the table at ``path`` and return that snapshot read back."""
    write_next_version(df, path)
    return read_latest_version(df.sparkSession, path, df.schema)
