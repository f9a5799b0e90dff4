"""Intermediate tables in the session's shared folder.

A staged table cuts the lineage: a lost executor re-reads files instead of repeating Python work.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from refrain.sources.tables import workspace

_MADE: set[str] = set()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder; what is written there goes when this process ends."""
    if not _MADE:
        atexit.register(_discard_all, spark.sparkContext._jvm)
    path = workspace(spark, "staged", f"{name}-{uuid.uuid4().hex}")
    _MADE.add(path)
    return path


def staged(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write a DataFrame once and return it as a table scan; its folder is added to ``made``."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    if made is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that `fresh_folder` made in this process and that nothing reads any more."""
    if path in _MADE:
        _MADE.remove(path)
        _delete(spark.sparkContext._jvm, path)


def discard_all(spark: SparkSession, made: list[str]) -> None:
    """`discard` every folder of a list, and empty the list."""
    while made:
        discard(spark, made.pop())


def _delete(jvm, path: str) -> None:
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


def _discard_all(jvm) -> None:
    try:
        while _MADE:
            _delete(jvm, _MADE.pop())
    except Exception:  # the JVM may already have ended; the files are then left to the folder's owner
        _MADE.clear()
