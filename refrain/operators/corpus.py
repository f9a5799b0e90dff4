"""Corpus preparation: label normalisation, row filters, row ids, label indexing and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.functions.hashing import fold_of, uniform_hash, weighted_choice
from refrain.functions.labels import label_index
from refrain.functions.text import GENRES, has_word_character, in_domain, normalize_label

# Rejection reasons of corpus preparation, in the order the rules are checked.
REJECTION_REASONS = ("null_lyrics", "null_genre", "no_word_character", "unknown_genre")


def normalize_genre_labels(df: DataFrame, keys: Sequence[str] = ("song_id",), text: str = "lyrics",
                           label: str = "genre", out: str = "genre_text") -> DataFrame:
    """Keep keys, text and the label trimmed of U+0020 spaces and lower-cased."""
    return df.select(*keys, text, normalize_label(label).alias(out))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = ("lyrics", "genre_text")) -> DataFrame:
    """Drop rows where any of the given columns is null; empty strings stay."""
    return df.dropna(how="any", subset=list(columns))


def filter_has_word(df: DataFrame, text: str = "lyrics") -> DataFrame:
    """Keep rows whose text holds an ASCII letter, digit or underscore; null text is dropped."""
    return df.filter(has_word_character(text))


def filter_known_labels(df: DataFrame, label: str = "genre_text", domain: Sequence[str] = GENRES) -> DataFrame:
    """Keep rows whose normalized label is a domain name (``unknown`` never is)."""
    return df.filter(in_domain(label, domain))


def assign_row_ids(df: DataFrame, out: str = "row_id", key: str | None = None) -> DataFrame:
    """Give every row a distinct 64-bit id (not consecutive), or use the caller's unique ``key``.

    Generated ids depend on the input partitioning, so persist the result before using it twice.
    """
    return df.withColumn(out, F.col(key).cast("bigint") if key else F.monotonically_increasing_id())


def rejection_reason(text: str | Column, raw_label: str | Column, domain: Sequence[str] = GENRES) -> Column:
    """The first preparation rule a row fails, or null when it is kept."""
    t = F.col(text) if isinstance(text, str) else text
    g = F.col(raw_label) if isinstance(raw_label, str) else raw_label
    return (
        F.when(t.isNull(), F.lit(REJECTION_REASONS[0]))
        .when(g.isNull(), F.lit(REJECTION_REASONS[1]))
        .when(~has_word_character(t), F.lit(REJECTION_REASONS[2]))
        .when(~in_domain(normalize_label(g), domain), F.lit(REJECTION_REASONS[3]))
    )


def label_counts(df: DataFrame, label: str = "genre") -> DataFrame:
    """Rows per label name; a partial aggregation, so hot labels are combined map-side."""
    return df.groupBy(F.col(label).alias("genre")).agg(F.count(F.lit(1)).alias("n_rows"))


def order_labels(counts: list[tuple[str, int]]) -> list[str]:
    """Label names by falling frequency, ties by name in code-point order."""
    return [name for name, _ in sorted(counts, key=lambda kv: (-kv[1], kv[0]))]


def fit_label_index(df: DataFrame, label: str = "genre") -> list[tuple[str, int]]:
    """Counts per label, collected; the result has one row per label name, bounded by the domain."""
    rows = label_counts(df, label).collect()
    counts = [(r["genre"], int(r["n_rows"])) for r in rows]
    order = order_labels(counts)
    n = dict(counts)
    return [(name, n[name]) for name in order]


def with_label(df: DataFrame, labels: Sequence[str], name: str = "genre", out: str = "label") -> DataFrame:
    """Add the numeric class index of each label name."""
    return df.withColumn(out, label_index(name, labels))


def random_split_column(key: str | Column, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                        names: Sequence[str] = ("train", "test")) -> Column:
    """A side per row from a seeded hash of its key: random, unstratified and reproducible."""
    return weighted_choice(uniform_hash(seed, key), weights, names)


def split_by_key(df: DataFrame, key: str, weights: Sequence[float] = (0.8, 0.2), seed: int = 42,
                 out: str = "side") -> DataFrame:
    """Add ``side`` (train or test) drawn from a seeded hash of ``key``."""
    return df.withColumn(out, random_split_column(key, weights, seed))


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42) -> list[DataFrame]:
    """Spark's own random split; sides depend on the input partitioning, so persist the input first."""
    return df.randomSplit(list(weights), seed)


def split_by_text_hash(df: DataFrame, text: str = "lyrics", weights: Sequence[float] = (0.8, 0.2),
                       seed: int = 42, out: str = "side") -> DataFrame:
    """Split so equal texts always share a side, in any run, table or partitioning."""
    return df.withColumn(out, weighted_choice(uniform_hash(seed, text, salt="text"), weights, ("train", "test")))


def assign_folds(df: DataFrame, key: str = "row_id", num_folds: int = 3, seed: int = 42, out: str = "fold") -> DataFrame:
    """A cross-validation fold per row, random and independent of the label."""
    return df.withColumn(out, fold_of(seed, key, num_folds))
