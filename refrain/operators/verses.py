"""Verses, the training examples: stemmed word lists cut from documents or from lines.

Both forms keep every word list inside its row (array functions plus one Arrow UDF for
stemming), so turning text into verses needs no shuffle and works on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.stemming import stem_words
from refrain.functions.text import GENRES, has_word_character, in_domain, normalize_label, split_lines, text_to_words
from refrain.operators.lines import chunk_verses, number_lines


def document_verses(df: DataFrame, text: str = "lyrics", keys: Sequence[str] = ("row_id",),
                    carry: Sequence[str] = ("label",), out: str = "verse") -> DataFrame:
    """Unit "document": each row is one verse (``verse_id`` 1) of its stemmed words.

    Rows whose word list ends up empty have no verse.
    """
    verses = df.select(*keys, F.lit(1).alias("verse_id"), *carry, stem_words(text_to_words(text)).alias(out))
    return verses.filter(F.size(out) > 0)


def line_verses(df: DataFrame, text: str = "lyrics", keys: Sequence[str] = ("row_id",),
                carry: Sequence[str] = ("label",), sentences_in_verse: int = 4, out: str = "verse") -> DataFrame:
    """Unit "line": cut each text into lines, and lines into verses of n line numbers.

    Line numbers are fixed before filtering, so a line that loses all its words leaves a gap
    in its verse; a verse whose lines all lost their words is absent.
    """
    line_words = F.transform(split_lines(text), lambda line: text_to_words(line))
    cut = df.select(*keys, *carry, line_words.alias("_line_words")).select(
        *keys, *carry, F.explode(chunk_verses("_line_words", sentences_in_verse)).alias("_v")
    )
    verses = cut.select(*keys, F.col("_v.verse_id").alias("verse_id"), *carry, F.col("_v.words").alias("_words"))
    verses = verses.filter(F.size("_words") > 0)
    return verses.select(*keys, "verse_id", *carry, stem_words("_words").alias(out))


def clean_line_feed(lines: DataFrame, group: str = "sheet_id", line: str = "line", label: str = "genre",
                    domain: Sequence[str] | None = GENRES) -> DataFrame:
    """Keep usable lines of a line-per-row feed.

    A line is kept when it is non-null and holds an ASCII word character; with a ``domain``,
    its label must also be non-null and normalize into the domain.
    """
    kept = lines.filter(F.col(line).isNotNull() & has_word_character(line))
    if domain is not None:
        kept = kept.filter(F.col(label).isNotNull() & in_domain(normalize_label(label), domain))
    return kept


def feed_verses(lines: DataFrame, group: str = "sheet_id", order: str = "line_no", line: str = "line",
                label: str = "genre", sentences_in_verse: int = 4, domain: Sequence[str] | None = GENRES,
                out: str = "verse") -> DataFrame:
    """Stemmed verses of a line-per-row feed: one row per (group, verse) with a word.

    Repeated deliveries count once.  Kept lines are numbered per group without gaps; verse v holds row numbers 4v-3 to 4v and
    takes the label of its first line.  Lines are stemmed before grouping, so the shuffle
    carries only word arrays.
    """
    kept = clean_line_feed(lines, group, line, label, domain)
    numbered = number_lines(kept, group, order, "row_number", copies=True)
    words = numbered.select(
        group, "row_number", normalize_label(label).alias(label), text_to_words(line).alias("_words")
    )
    vid = (F.floor((F.col("row_number") - 1) / sentences_in_verse) + 1).cast("int")
    has_words = F.size("_words") > 0
    grouped = words.withColumn("verse_id", vid).groupBy(group, "verse_id").agg(
        F.min_by(F.when(has_words, F.col(label)), F.when(has_words, F.col("row_number"))).alias(label),
        F.array_sort(F.collect_list(F.struct(F.col("row_number").alias("r"), F.col("_words").alias("w")))).alias("_lines"),
    )
    # Wordless lines travel as empty lists and are dropped here, after the text expression has
    # been evaluated once per line.
    verses = grouped.select(group, "verse_id", label, F.flatten(F.col("_lines").getField("w")).alias("_words"))
    verses = verses.filter(F.size("_words") > 0)
    return verses.select(group, "verse_id", label, stem_words("_words").alias(out))


def document_verse_lengths(df: DataFrame, text: str = "lyrics", carry: Sequence[str] = ("genre",),
                           out: str = "n_words") -> DataFrame:
    """Length of each document verse, without stemming; null for a row that has no verse.

    Stemming maps every word to one stem, so a verse has as many words as its unstemmed word
    list; length statistics therefore skip the Python stemming step entirely.  Rows without a
    verse are kept with a null length (aggregates skip nulls) instead of being filtered, so the
    text expression is evaluated once per row rather than again in a filter.
    """
    n = F.size(text_to_words(text))
    return df.select(*carry, F.when(n > 0, n).alias(out))
