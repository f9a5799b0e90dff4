"""Text jobs over the lyrics corpus: cleaning, tokens, stop words, words, stems and verses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.text import CLEAN_SQL, KEPT_ROWS_SQL, TOKENS_SQL, WORDS_SQL, clean_text, remove_stop_words, tokenize_cleaned
from refrain.operators import stats
from refrain.operators.lines import split_into_lines
from refrain.operators.verses import document_verse_lengths, document_verses
from refrain.operators.words import empty_token_report, explode_words, stem_word_counts
from refrain.plans.corpus import LYRICS, prepared
from refrain.sources.tables import read_table, spread


def clean_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song row with its cleaned lyrics."""
    songs = spread(read_table(spark, tables_dir, LYRICS).select("song_id", "lyrics"))
    return songs.select("song_id", clean_text("lyrics").alias("clean"))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_lyrics(spark, tables_dir).filter(F.col("clean").isNotNull())
    return cleaned.select("song_id", tokenize_cleaned("clean").alias("tokens"))


def tokenize_lyrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every song row whose cleaned lyrics are present."""
    return _tokens(spark, tables_dir)


def remove_stop_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lists without stop words, one row per tokenized song row."""
    return _tokens(spark, tables_dir).select("song_id", remove_stop_words("tokens").alias("words"))


def explode_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every song row, with its position."""
    return explode_words(remove_stop_words_job(spark, tables_dir), "words", ("song_id",))


def stem_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct corpus word with its Porter2 stem and its number of occurrences."""
    return stem_word_counts(explode_words_job(spark, tables_dir))


def text_to_verses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verse of stemmed words per prepared row (unit "document")."""
    return document_verses(prepared(spark, tables_dir), "lyrics", ("row_id",), ("label",))


def genre_verses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verses of all prepared rows with their genre names."""
    return document_verses(prepared(spark, tables_dir), "lyrics", ("row_id",), ("genre",))


def empty_token_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with empty tokens or with no word left."""
    return empty_token_report(prepared(spark, tables_dir), "lyrics", ("row_id", "song_id"))


def genre_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens per genre of the prepared corpus."""
    return stats.genre_token_counts(prepared(spark, tables_dir))


def verse_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre and word count of every document verse (stemming keeps counts, so it is skipped)."""
    return document_verse_lengths(prepared(spark, tables_dir), "lyrics", ("genre",))


def verse_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verse count and length figures per genre."""
    return stats.verse_length_stats(verse_lengths(spark, tables_dir), length="n_words")


def approx_verse_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of verse length per genre."""
    return stats.approx_verse_length_quantiles(verse_lengths(spark, tables_dir), length="n_words")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stems and exact stem occurrences per genre."""
    return stats.approx_vocabulary_size(genre_verses(spark, tables_dir))


def top_words_per_genre(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent stems of each genre."""
    return stats.top_words(genre_verses(spark, tables_dir), k)


def split_lyrics_into_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of every prepared row."""
    return split_into_lines(prepared(spark, tables_dir), "lyrics", ("row_id",))


# Reference SQL (DuckDB, tables as views by name) for the text queries that need no stemming.
CLEAN_LYRICS_SQL = f"SELECT song_id, {CLEAN_SQL} AS clean FROM song_lyrics"

TOKENIZE_LYRICS_SQL = (
    f"WITH c AS (SELECT song_id, {CLEAN_SQL} AS clean FROM song_lyrics WHERE lyrics IS NOT NULL) "
    f"SELECT song_id, {TOKENS_SQL} AS tokens FROM c")

REMOVE_STOP_WORDS_SQL = f"WITH t AS ({TOKENIZE_LYRICS_SQL}) SELECT song_id, {WORDS_SQL} AS words FROM t"

EXPLODE_WORDS_SQL = (
    f"WITH w AS ({REMOVE_STOP_WORDS_SQL}) "
    "SELECT song_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM w")

_KEPT_WORDS_SQL = (
    f"WITH c AS (SELECT lower(trim(genre, ' ')) AS genre, {CLEAN_SQL} AS clean FROM song_lyrics WHERE {KEPT_ROWS_SQL}), "
    f"t AS (SELECT genre, {TOKENS_SQL} AS tokens FROM c), "
    f"w AS (SELECT genre, {WORDS_SQL} AS words FROM t), "
    "labels AS (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS label FROM w GROUP BY genre) ")

GENRE_TOKEN_COUNTS_SQL = (
    _KEPT_WORDS_SQL
    + "SELECT w.genre, CAST(labels.label AS DOUBLE) AS label, count(*) AS n_docs, sum(len(words)) AS n_tokens "
    "FROM w JOIN labels USING (genre) GROUP BY w.genre, labels.label")

VERSE_LENGTH_STATS_SQL = (
    _KEPT_WORDS_SQL
    + "SELECT genre, count(*) AS n_verses, CAST(min(len(words)) AS INTEGER) AS min_words, "
    "CAST(max(len(words)) AS INTEGER) AS max_words, avg(len(words)) AS avg_words, "
    "count(*) FILTER (WHERE len(words) > 1000) AS n_over_1000 FROM w WHERE len(words) > 0 GROUP BY genre")
