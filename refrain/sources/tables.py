"""Table locations, fingerprints and a shared workspace for persisted intermediate tables.

Jobs persist what later steps must see unchanged (row ids, splits, models) as Parquet tables
under the workspace.  The workspace lives in the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster); a machine-local temporary
folder is used only when that setting is absent and the master is local.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or a local one in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for persisted tables")
        root = _LOCAL_FALLBACK.get(master)
        if root is None:
            root = tempfile.mkdtemp(prefix="refrain-")
            _LOCAL_FALLBACK[master] = root
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Version of the persisted layout; folders written by another layout are never reused.
LAYOUT_VERSION = "6"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for this library's persisted tables."""
    return "/".join([checkpoint_root(spark), "refrain", f"layout-{LAYOUT_VERSION}", *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as tables written by Spark are."""
    p, fs = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str], **params) -> str:
    """A short digest of input tables (path, size, number of files, modification time) and job parameters.

    Asks the file system for a summary of each path, so the number of calls does not grow with
    the number of files; writing, adding or removing a file changes the digest.
    """
    entries = []
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        status, content = fs.getFileStatus(p), fs.getContentSummary(p)
        entries.append((status.getPath().toString(), content.getLength(), content.getFileCount(),
                        status.getModificationTime()))
    blob = json.dumps({"files": entries, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:16]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a Parquet table, replacing any earlier content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark: SparkSession, build, path: str) -> str:
    """Build a folder once and publish it atomically at ``path``.

    ``build(tmp_path)`` writes into a fresh folder beside ``path``, which is then renamed into
    place.  When another job published ``path`` first, that copy is kept and the fresh folder,
    made by this call, is removed.
    """
    if path_exists(spark, path):
        return path
    p, fs = _fs(spark, path)
    # A leading underscore keeps the fresh folder hidden from table listings wherever it lands.
    tmp = f"{p.getParent().toString()}/_{p.getName()}.tmp-{uuid.uuid4().hex}"
    build(tmp)
    t, _ = _fs(spark, tmp)
    fs.mkdirs(p.getParent())
    if not fs.rename(t, p):
        if not fs.exists(p):
            raise RuntimeError(f"could not publish {path}")
        fs.delete(t, True)
    else:
        # Renaming onto a folder that appeared meanwhile moves the fresh folder inside it.
        nested = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, t.getName())
        if fs.exists(nested):
            fs.delete(nested, True)
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer tasks than the cluster has cores.

    Large inputs arrive in many files and keep their scan partitioning (no shuffle is added);
    a small table stored as one row group is split round-robin so that Python-side work such
    as stemming runs on every core.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
