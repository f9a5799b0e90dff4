"""Corpus quality reports: label conflicts between copies of a text, and test-text leakage.

Copies of one lyric (covers, repeated deliveries) can carry different genres, which caps the
reachable accuracy, and a row-id split can put copies on both sides, which flatters it.  Both
reports group by a SHA-256 key of the text, combining counts map-side first, so a text copied
many times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.functions.text import KEPT_ROWS_SQL
from refrain.plans.corpus import prepared


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = prepared(spark, tables_dir, check_train=False)
    return rows.select(F.sha2("lyrics", 256).alias("text_key"), "genre", "split")


def cover_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of the prepared corpus that carry more than one genre, with rows per genre."""
    per_genre = _keyed(spark, tables_dir).groupBy("text_key", "genre").agg(F.count(F.lit(1)).alias("n"))
    per_text = per_genre.groupBy("text_key").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_genres"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("genre", "n")))).alias("rows_per_genre"),
    )
    return per_text.filter(F.col("n_genres") > 1)


def test_text_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: test rows, and test rows whose exact text also occurs among training rows."""
    per_text_genre = _keyed(spark, tables_dir).groupBy("text_key", "genre").agg(
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
    )
    in_train = F.max(F.col("n_train") > 0).over(Window.partitionBy("text_key"))
    flagged = per_text_genre.withColumn("in_train", in_train).filter(F.col("n_test") > 0)
    return flagged.groupBy("genre").agg(
        F.sum("n_test").cast("bigint").alias("n_test"),
        F.sum(F.when(F.col("in_train"), F.col("n_test")).otherwise(0)).cast("bigint").alias("n_leaked"),
    ).withColumn("leaked_share", F.col("n_leaked") / F.col("n_test"))


# Reference SQL (DuckDB, tables as views by name) for the label-conflict report.
COVER_LABEL_CONFLICTS_SQL = (
    "WITH k AS (SELECT sha256(lyrics) AS text_key, lower(trim(genre, ' ')) AS genre FROM song_lyrics WHERE "
    + KEPT_ROWS_SQL + "), g AS (SELECT text_key, genre, count(*) AS n FROM k GROUP BY ALL) "
    "SELECT text_key, sum(n) AS n_rows, count(*) AS n_genres, map_from_entries(list({'k': genre, 'v': n} ORDER BY genre)) "
    "AS rows_per_genre FROM g GROUP BY text_key HAVING count(*) > 1")
