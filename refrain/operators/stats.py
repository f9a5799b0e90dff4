"""Corpus statistics per genre: token counts, verse lengths, vocabulary size and top words.

Every statistic is an aggregation with map-side partial results (counts, sums, HyperLogLog
sketches, quantile summaries), so a genre holding a large share of rows is combined before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.text import text_to_words

# Longest piece of a verse that one word-vector training sentence holds.
WORD2VEC_PIECE = 1000


def genre_token_counts(prepared: DataFrame, text: str = "lyrics", genre: str = "genre", label: str = "label") -> DataFrame:
    """Documents and tokens (after cleaning, tokenizing, stop words; empty tokens included) per genre."""
    return prepared.groupBy(genre, label).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.size(text_to_words(text))).cast("bigint").alias("n_tokens"),
    )


def verse_length_stats(verses: DataFrame, genre: str = "genre", verse: str = "verse", length: str | None = None) -> DataFrame:
    """Verses, shortest, longest and mean length, and verses over one training piece, per genre.

    ``length`` names a precomputed length column (null for a row without a verse); otherwise
    the length of ``verse`` is used.
    """
    n = F.col(length) if length else F.size(verse)
    stats = verses.groupBy(genre).agg(
        F.count(n).alias("n_verses"),
        F.min(n).cast("int").alias("min_words"),
        F.max(n).cast("int").alias("max_words"),
        F.avg(n).alias("avg_words"),
        F.count(F.when(n > WORD2VEC_PIECE, 1)).alias("n_over_1000"),
    )
    return stats.filter(F.col("n_verses") > 0)


def approx_verse_length_quantiles(verses: DataFrame, genre: str = "genre", verse: str = "verse",
                                  accuracy: int = 10000, length: str | None = None) -> DataFrame:
    """Median and 90th percentile of verse length per genre from mergeable quantile summaries."""
    n = F.col(length) if length else F.size(verse)
    q = F.percentile_approx(n, [0.5, 0.9], accuracy)
    return verses.groupBy(genre).agg(q.alias("_q"), F.count(n).alias("_n")).filter(F.col("_n") > 0).select(
        genre, F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def approx_vocabulary_size(verses: DataFrame, genre: str = "genre", verse: str = "verse", rsd: float = 0.01) -> DataFrame:
    """Distinct non-empty stems per genre by HyperLogLog++, and exact non-empty stem occurrences."""
    words = verses.select(genre, F.explode(verse).alias("_w")).filter(F.col("_w") != "")
    return words.groupBy(genre).agg(
        F.approx_count_distinct("_w", rsd).alias("approx_distinct"),
        F.count(F.lit(1)).alias("n_words"),
    )


def top_words(verses: DataFrame, k: int = 20, genre: str = "genre", verse: str = "verse") -> DataFrame:
    """The k most frequent non-empty stems per genre, ties by stem in code-point order.

    Counts are combined map-side; the rank filter lets Spark keep only the top k per genre
    in each partition before the final shuffle.
    """
    words = verses.select(genre, F.explode(verse).alias("stem")).filter(F.col("stem") != "")
    counts = words.groupBy(genre, "stem").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(genre).orderBy(F.col("n").desc(), F.col("stem").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(genre, "rank", "stem", "n")
