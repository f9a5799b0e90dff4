"""Word-level operators: per-row word lists, one row per word, stems and empty-token checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.stemming import stem_word
from refrain.functions.text import clean_text, remove_stop_words, tokenize_cleaned


def explode_words(df: DataFrame, words: str = "words", keys: Sequence[str] = ("song_id",),
                  pos: str = "pos", out: str = "word") -> DataFrame:
    """One row per list element with its 1-based position; null or empty lists give no row."""
    return df.select(*keys, F.posexplode(words).alias("_pos", out)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(pos), out
    )


def stem_word_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word with its stem.

    Words are counted first (map-side combined), so each distinct word is stemmed once.
    """
    counts = words.groupBy(word).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(word).alias("word"), stem_word(word).alias("stem"), "n")


def empty_token_report(df: DataFrame, text: str = "lyrics", keys: Sequence[str] = ("row_id", "song_id")) -> DataFrame:
    """Rows whose words include an empty token or whose word list ends up empty."""
    tokens = tokenize_cleaned(clean_text(text))
    scored = df.select(*keys, tokens.alias("_tokens")).select(
        *keys, "_tokens", remove_stop_words("_tokens").alias("_words")
    )
    report = scored.select(
        *keys,
        F.size("_tokens").cast("int").alias("n_tokens"),
        F.size(F.filter("_words", lambda w: w == "")).cast("int").alias("n_empty"),
        (F.size("_words") == 0).alias("vanishes"),
    )
    return report.filter((F.col("n_empty") > 0) | F.col("vanishes"))
