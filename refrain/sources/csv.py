"""CSV corpora: headered files whose quoted fields may hold line breaks, quotes and commas."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files at a path (a file, a folder or a pattern), grouped by the column names in their first line.

    Only the first line of each file is read, many files at a time.  Hidden and empty files are left out.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(conf)
    found = [f for f in fs.globStatus(place) or []]
    files = [f.getPath() for top in found for f in (fs.listStatus(top.getPath()) if top.isDirectory() else [top]) if f.isFile()]
    files = [f for f in files if not f.getName().startswith(("_", "."))]
    if not files:
        raise FileNotFoundError(f"no CSV file at {path}")
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(file) -> tuple[str, ...]:
        stream, codec = fs.open(file), codecs.getCodec(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return tuple(next(csv.reader([(reader.readLine() or "").removeprefix("\ufeff")]), ()))
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=32) as pool:
        headers = list(pool.map(header, files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for names, file in zip(headers, files):
        if names:
            groups.setdefault(names, []).append(file.toString())
    return groups


def read_text_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multi_line: bool = True,
    escape: str = '"',
) -> DataFrame:
    """Read headered CSV files with every column as text (no type inference).

    Columns are found by their names in each file's header, so files may hold them in different orders and beside
    different other columns; a file without one of them fails the scan.  Quoted fields keep their line breaks, CRs and commas; a
    doubled quote inside a quoted field is one quote (``escape``).  ``multi_line`` keeps quoted line breaks inside a record, at the
    cost of reading each file in one task, so a large corpus should arrive as many files.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", escape)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    parts = []
    for names, files in files_by_header(spark, path).items():
        if missing := set(columns) - set(names):
            raise ValueError(f"{files[0]} has no column {', '.join(sorted(missing))}")
        schema = StructType([StructField(name, StringType(), True) for name in names])
        parts.append(reader.schema(schema).csv(files).select(*columns))
    if not parts:
        return spark.createDataFrame([], StructType([StructField(name, StringType(), True) for name in columns]))
    return reduce(DataFrame.unionByName, parts)


def read_lyrics_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a lyrics corpus from CSV: ``song_id, lyrics, genre`` with ``song_id`` as BIGINT.

    An id that is not a whole number reads as null instead of failing the scan.
    """
    raw = read_text_csv(spark, path, columns)
    return raw.select(F.col("song_id").try_cast("bigint").alias("song_id"), "lyrics", "genre")


def write_text_csv(df: DataFrame, path: str) -> None:
    """Write text columns as headered CSV files that :func:`read_text_csv` reads back unchanged, except that empty text becomes null."""
    (df.write.option("header", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").csv(path))
