"""Corpus preparation jobs over the ``song_lyrics`` table.

``prepared_corpus_table`` does the work once per input: it gives every raw row a row id,
checks it against the preparation rules, draws its split from a seeded hash of the id, and
writes one Parquet table partitioned by ``split`` (``train``, ``test`` and ``rejected``)
together with the label index.  Later jobs read that table, so row ids and splits are the
same wherever they are used, and a rerun on unchanged input reuses them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.text import GENRES, KEPT_ROWS_SQL, normalize_label, sql_in
from refrain.operators.corpus import (
    assign_folds,
    assign_row_ids,
    drop_incomplete,
    filter_has_word,
    filter_known_labels,
    order_labels,
    normalize_genre_labels,
    random_split_column,
    rejection_reason,
    split_by_key,
    split_by_text_hash,
    with_label,
)
from refrain.operators.near_text import near_text_groups
from refrain.sources.tables import fingerprint, publish, read_table, spread, table_path, workspace, write_table

LOG = logging.getLogger("refrain")
LYRICS = "song_lyrics"
SEED = 42
TRAIN_TEST = (0.8, 0.2)


class EmptyTrainingSet(RuntimeError):
    """Raised when corpus preparation leaves no training row."""


def corpus_location(spark: SparkSession, tables_dir: str, domain: Sequence[str] = GENRES,
                    weights: Sequence[float] = TRAIN_TEST, seed: int = SEED) -> str:
    """Workspace folder of the persisted corpus for this input and these parameters."""
    fp = fingerprint(spark, [table_path(tables_dir, LYRICS)], domain=list(domain), weights=list(weights), seed=seed)
    return workspace(spark, "corpus", fp)


def build_corpus_table(spark: SparkSession, raw: DataFrame, location: str, domain: Sequence[str] = GENRES,
                       weights: Sequence[float] = TRAIN_TEST, seed: int = SEED) -> None:
    """Write ``rows`` (every raw row with id, normalized genre, reason and split) and ``labels``."""
    song_id = F.col("song_id") if "song_id" in raw.columns else F.lit(None).cast("bigint")
    keyed = spread(assign_row_ids(raw.select(song_id.alias("song_id"), "lyrics", "genre")))
    reason = rejection_reason("lyrics", "genre", domain)
    rows = keyed.select(
        "row_id", "song_id", "lyrics", normalize_label("genre").alias("genre"), reason.alias("reason")
    ).withColumn(
        "split", F.when(F.col("reason").isNull(), random_split_column("row_id", weights, seed)).otherwise("rejected")
    )
    write_table(rows, f"{location}/rows", partition_by=["split"])
    kept = spark.read.parquet(f"{location}/rows").filter(F.col("split").isin("train", "test"))
    # One aggregation gives both the label index and the split report: at most two rows per
    # domain name, so it is collected and both small tables are formed on the driver.
    per_side = [(r["split"], r["genre"], int(r["n"])) for r in
                kept.groupBy("split", "genre").agg(F.count(F.lit(1)).alias("n")).collect()]
    totals: dict[str, int] = {}
    for _, genre, n in per_side:
        totals[genre] = totals.get(genre, 0) + n
    names = order_labels(list(totals.items()))
    labels = spark.createDataFrame([(g, float(i), totals[g]) for i, g in enumerate(names)],
                                   "genre string, label double, n_rows bigint")
    write_table(labels.coalesce(1), f"{location}/labels")
    report_rows = []
    for side in ("all", "train", "test"):
        present = {g for s, g, _ in per_side if side == "all" or s == side}
        n = sum(c for s, _, c in per_side if side == "all" or s == side)
        report_rows.append((side, n, [g for g in names if g in present]))
    report = spark.createDataFrame(report_rows, "split string, n_rows bigint, labels array<string>")
    write_table(report.coalesce(1), f"{location}/report")
    LOG.info("prepared corpus at %s: %d valid rows, %d train, %d test; labels %s", location,
             report_rows[0][1], report_rows[1][1], report_rows[2][1], names)


def prepared_corpus_table(spark: SparkSession, tables_dir: str, domain: Sequence[str] = GENRES,
                          weights: Sequence[float] = TRAIN_TEST, seed: int = SEED) -> str:
    """Location of the persisted corpus for this input, building it when absent."""
    location = corpus_location(spark, tables_dir, domain, weights, seed)
    raw = read_table(spark, tables_dir, LYRICS)
    return publish(spark, lambda tmp: build_corpus_table(spark, raw, tmp, domain, weights, seed), location)


# Small facts of a published corpus table, which never changes once published.
_SUMMARY: dict[str, tuple[list[str], int]] = {}


def _summary(spark: SparkSession, location: str) -> tuple[list[str], int]:
    """Label names in index order and the number of training rows of a published corpus."""
    if location not in _SUMMARY:
        names = [r["genre"] for r in spark.read.parquet(f"{location}/labels").orderBy("label").collect()]
        report = {r["split"]: r["n_rows"] for r in spark.read.parquet(f"{location}/report").collect()}
        _SUMMARY[location] = (names, int(report.get("train", 0)))
    return _SUMMARY[location]


def label_list(spark: SparkSession, location: str) -> list[str]:
    """Genre names ordered by label index (a handful of rows, bounded by the domain)."""
    return list(_summary(spark, location)[0])


def read_corpus_table(spark: SparkSession, location: str, check_train: bool = True) -> DataFrame:
    """Kept rows of a published corpus table; fails on an empty train side unless told not to check."""
    rows = spark.read.parquet(f"{location}/rows").filter(F.col("split").isin("train", "test"))
    if check_train and _summary(spark, location)[1] == 0:
        raise EmptyTrainingSet("corpus preparation left no training row")
    return with_label(rows, label_list(spark, location)).select("row_id", "song_id", "lyrics", "genre", "label", "split")


def prepared(spark: SparkSession, tables_dir: str, check_train: bool = True) -> DataFrame:
    """Kept rows: ``row_id, song_id, lyrics, genre, label, split``; fails on an empty train side."""
    return read_corpus_table(spark, prepared_corpus_table(spark, tables_dir), check_train)


def kept_songs(spark: SparkSession, tables_dir: str, *columns: str, copies: bool = False) -> DataFrame:
    """``song_id, lyrics, genre, label`` and further columns of the songs that preparation keeps, without its split.

    Rows with an equal song id are copies and count once, unless ``copies`` asks for all of them.
    """
    raw = read_table(spark, tables_dir, LYRICS).filter(rejection_reason("lyrics", "genre").isNull())
    rows = raw.select("song_id", "lyrics", normalize_label("genre").alias("genre"), *columns)
    return with_label(rows if copies else rows.dropDuplicates(["song_id"]), corpus_labels(spark, tables_dir))


def corpus_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its persisted id and unchanged text: ``row_id, song_id, lyrics``."""
    location = prepared_corpus_table(spark, tables_dir)
    return spark.read.parquet(f"{location}/rows").select("row_id", "song_id", "lyrics")


def prepare_training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed, validated train and test rows of the lyrics corpus."""
    return prepared(spark, tables_dir)


def corpus_labels(spark: SparkSession, tables_dir: str) -> list[str]:
    """Genre names of the prepared corpus in label-index order."""
    return label_list(spark, prepared_corpus_table(spark, tables_dir))


def index_genre_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre, class index (by falling frequency, ties by name) and kept rows per genre."""
    location = prepared_corpus_table(spark, tables_dir)
    return spark.read.parquet(f"{location}/labels").select("genre", "label", "n_rows")


def corpus_split_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and label names per split ('all', 'train', 'test'); fails on an empty train side.

    The report is written when the corpus is prepared, so this reads a three-row table.
    """
    prepared(spark, tables_dir)
    return spark.read.parquet(f"{prepared_corpus_table(spark, tables_dir)}/report")


def split_statistics(df: DataFrame) -> DataFrame:
    """Rows and label names (in label order) of each split and of all rows together."""
    per_label = df.groupBy("split", "label", "genre").agg(F.count(F.lit(1)).alias("n"))
    overall = per_label.groupBy("label", "genre").agg(F.sum("n").alias("n")).withColumn("split", F.lit("all"))
    both = per_label.unionByName(overall)
    return both.groupBy("split").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.array_sort(F.collect_list(F.struct("label", "genre"))).getField("genre").alias("labels"),
    )


def dropped_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that preparation rejects, each with the first rule it fails."""
    location = prepared_corpus_table(spark, tables_dir)
    return spark.read.parquet(f"{location}/rows").filter(F.col("split") == "rejected").select("song_id", "reason")


def assign_song_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its persisted row id (repeated rows get distinct ids)."""
    location = prepared_corpus_table(spark, tables_dir)
    return spark.read.parquet(f"{location}/rows").select("song_id", "row_id")


def normalize_genre_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song row with its lyrics and its trimmed, lower-cased genre."""
    return normalize_genre_labels(read_table(spark, tables_dir, LYRICS))


def drop_incomplete_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows whose lyrics and normalized genre are both present."""
    return drop_incomplete(normalize_genre_labels(read_table(spark, tables_dir, LYRICS)))


def filter_songs_with_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song rows whose lyrics hold an ASCII letter, digit or underscore."""
    return filter_has_word(read_table(spark, tables_dir, LYRICS).select("song_id", "lyrics"))


def filter_known_genres(spark: SparkSession, tables_dir: str, domain: Sequence[str] = GENRES) -> DataFrame:
    """Song rows whose normalized genre is a domain name."""
    labelled = read_table(spark, tables_dir, LYRICS).select("song_id", normalize_label("genre").alias("genre_text"))
    return filter_known_labels(labelled, "genre_text", domain)


def split_by_text_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows with a side drawn from their lyrics text, so equal texts share a side."""
    rows = prepared(spark, tables_dir, check_train=False).select("song_id", "lyrics")
    return split_by_text_hash(rows, "lyrics", TRAIN_TEST, SEED)


def split_by_near_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept song with its group of nearly equal lyrics and a side drawn per group, so altered copies share a side."""
    groups = near_text_groups(kept_songs(spark, tables_dir))
    return split_by_key(groups, "group_id", TRAIN_TEST, SEED)


def assign_cv_folds(spark: SparkSession, tables_dir: str, num_folds: int = 3) -> DataFrame:
    """A cross-validation fold for every training row of the prepared corpus."""
    train = prepared(spark, tables_dir).filter(F.col("split") == "train").select("row_id")
    return assign_folds(train, "row_id", num_folds, SEED)


def canonicalize_genre_names(spark: SparkSession, tables_dir: str, domain: Sequence[str] = GENRES) -> DataFrame:
    """Each distinct raw genre value (null included), its domain name in upper case, and its rows."""
    from refrain.operators.labels import canonicalize_labels

    counts = read_table(spark, tables_dir, LYRICS).groupBy(F.col("genre").alias("raw_genre")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return canonicalize_labels(counts, "raw_genre", domain).select("raw_genre", "canonical", "n_rows")


# Reference SQL (DuckDB, tables as views by name) for the row-level corpus queries.
NORMALIZE_GENRE_LABELS_SQL = "SELECT song_id, lyrics, lower(trim(genre, ' ')) AS genre_text FROM song_lyrics"

DROP_INCOMPLETE_SONGS_SQL = (
    "SELECT song_id, lyrics, lower(trim(genre, ' ')) AS genre_text FROM song_lyrics "
    "WHERE lyrics IS NOT NULL AND genre IS NOT NULL")

FILTER_SONGS_WITH_WORD_SQL = "SELECT song_id, lyrics FROM song_lyrics WHERE regexp_matches(lyrics, '[A-Za-z0-9_]')"

FILTER_KNOWN_GENRES_SQL = (
    "SELECT song_id, lower(trim(genre, ' ')) AS genre_text FROM song_lyrics "
    "WHERE lower(trim(genre, ' ')) IN " + sql_in(GENRES))

INDEX_GENRE_LABELS_SQL = (
    "SELECT genre, CAST(row_number() OVER (ORDER BY count(*) DESC, genre) - 1 AS DOUBLE) AS label, "
    "count(*) AS n_rows FROM (SELECT lower(trim(genre, ' ')) AS genre FROM song_lyrics WHERE "
    + KEPT_ROWS_SQL + ") GROUP BY genre")

DROPPED_ROWS_REPORT_SQL = (
    "SELECT song_id, CASE WHEN lyrics IS NULL THEN 'null_lyrics' WHEN genre IS NULL THEN 'null_genre' "
    "WHEN NOT regexp_matches(lyrics, '[A-Za-z0-9_]') THEN 'no_word_character' ELSE 'unknown_genre' END AS reason "
    "FROM song_lyrics WHERE NOT coalesce(" + KEPT_ROWS_SQL + ", false)")

CANONICALIZE_GENRE_NAMES_SQL = (
    "SELECT genre AS raw_genre, CASE WHEN lower(upper(genre)) IN " + sql_in(GENRES)
    + " THEN upper(lower(upper(genre))) END AS canonical, count(*) AS n_rows FROM song_lyrics GROUP BY genre")
