"""Songs and delivered lyric sheets merged into one labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.text import CLEAN_SQL, KEPT_ROWS_SQL, TOKENS_SQL, clean_text, normalize_label, tokenize_cleaned
from refrain.operators.corpus import rejection_reason
from refrain.operators.lines import unite_lines
from refrain.plans.corpus import LYRICS
from refrain.plans.feed import LINES
from refrain.sources.csv import write_text_csv
from refrain.sources.tables import fingerprint, publish, read_table, table_path, workspace, write_table


def labelled_sheets(lines: DataFrame) -> DataFrame:
    """``id, lyrics, genre`` per sheet of a line-per-row feed: its lines as one text, and the first genre that a line states."""
    first = lines.groupBy("sheet_id").agg(F.min_by("genre", F.when(F.col("genre").isNotNull(), F.col("line_no"))).alias("genre"))
    return unite_lines(lines).join(first, "sheet_id").select(F.col("sheet_id").alias("id"), "lyrics", "genre")


def merge_corpora(songs: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per distinct text of two tables ``id, lyrics, genre``: ``lyrics, genre, n_songs, n_sheets, n_genres``.

    Rows with an equal id are copies and count once; rows that training would reject, and texts without a word, are left
    out.  Texts with the same words in the same order are one text, so case, punctuation and spacing don't matter.  It is
    given as in the song with the lowest id, or else as in the lowest sheet, with the genre that most of its songs and sheets
    carry, the first name on ties.
    """
    both = songs.select(F.lit(0).alias("origin"), "id", "lyrics", "genre").unionByName(
        sheets.select(F.lit(1).alias("origin"), "id", "lyrics", "genre"))
    kept = both.where(rejection_reason("lyrics", "genre").isNull()).dropDuplicates(["origin", "id"])
    words = F.filter(tokenize_cleaned(clean_text("lyrics")), lambda w: w != "")
    rows = kept.select("origin", "id", "lyrics", normalize_label("genre").alias("genre"),
                       F.when(F.size(words) > 0, F.sha2(F.to_json(words), 256)).alias("same")).where("same IS NOT NULL").checkpoint()
    # Texts stay where they are: only their ids are grouped, and the chosen rows are then looked up.
    per_genre = rows.groupBy("same", "genre").agg(
        F.count(F.when(F.col("origin") == 0, 1)).alias("songs"), F.count(F.when(F.col("origin") == 1, 1)).alias("sheets"),
        F.min(F.struct("origin", "id")).alias("first"))
    texts = per_genre.groupBy("same").agg(
        F.min(F.struct((-F.col("songs") - F.col("sheets")).alias("n"), "genre"))["genre"].alias("genre"), F.sum("songs").alias("n_songs"),
        F.sum("sheets").alias("n_sheets"), F.count(F.lit(1)).alias("n_genres"), F.min("first").alias("first"))
    chosen = texts.select("first.origin", "first.id", "genre", "n_songs", "n_sheets", "n_genres")
    return rows.select("origin", "id", "lyrics").join(chosen, ["origin", "id"]).drop("origin", "id")


def merge_training_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text of the song table and the line feed with its genre, also written as CSV files to train from.

    The folder holds ``corpus`` (Parquet) and ``csv`` (``lyrics, genre``), which :func:`refrain.plans.training.train_from_csv` reads.
    """
    songs = read_table(spark, tables_dir, LYRICS).withColumnRenamed("song_id", "id")
    sheets = labelled_sheets(read_table(spark, tables_dir, LINES))

    def build(tmp: str) -> None:
        write_table(merge_corpora(songs, sheets), f"{tmp}/corpus")
        write_text_csv(spark.read.parquet(f"{tmp}/corpus").select("lyrics", "genre"), f"{tmp}/csv")

    fp = fingerprint(spark, [table_path(tables_dir, LYRICS), table_path(tables_dir, LINES)])
    return spark.read.parquet(f"{publish(spark, build, workspace(spark, 'merged', fp))}/corpus")


# Reference SQL (DuckDB, tables as views by name).
MERGE_TRAINING_CORPORA_SQL = (
    "WITH lines AS (SELECT DISTINCT sheet_id, line_no, line, genre FROM lyric_lines), "
    "texts AS (SELECT DISTINCT 0 AS origin, song_id AS id, lyrics, genre FROM song_lyrics "
    "UNION ALL SELECT 1, sheet_id, string_agg(line, chr(10) ORDER BY line_no), arg_min(genre, line_no) FILTER (genre IS NOT NULL) "
    "FROM lines GROUP BY sheet_id), "
    f"c AS (SELECT origin, id, lyrics, lower(trim(genre, ' ')) AS genre, {CLEAN_SQL} AS clean FROM texts WHERE {KEPT_ROWS_SQL}), "
    f"w AS (SELECT origin, id, lyrics, genre, list_filter({TOKENS_SQL}, lambda x: x <> '') AS words FROM c), "
    "g AS (SELECT words, genre, count(*) AS n FROM w WHERE len(words) > 0 GROUP BY ALL), "
    "named AS (SELECT words, genre, count(*) OVER (PARTITION BY words) AS n_genres, "
    "row_number() OVER (PARTITION BY words ORDER BY n DESC, genre) AS nth FROM g), "
    "firsts AS (SELECT words, lyrics, count(*) FILTER (origin = 0) OVER (PARTITION BY words) AS n_songs, "
    "count(*) FILTER (origin = 1) OVER (PARTITION BY words) AS n_sheets, "
    "row_number() OVER (PARTITION BY words ORDER BY origin, id) AS nth FROM w) "
    "SELECT lyrics, genre, n_songs, n_sheets, n_genres FROM firsts JOIN named USING (words) WHERE firsts.nth = 1 AND named.nth = 1")
