"""Line and verse operators for corpora that arrive or are cut one line per row.

The grouping operators (``number_lines``, ``unite_words``, ``assemble_verses``) carry
positions and sort by them, so results never depend on input order.  Groups are single lines
or verses of a few lines, so no group grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.functions.text import split_lines


def split_into_lines(df: DataFrame, text: str = "lyrics", keys: Sequence[str] = ("row_id",),
                     out: str = "line", number: str = "line_no") -> DataFrame:
    """One row per line of each text, numbered from 1 in text order before any filtering."""
    return df.select(*keys, F.posexplode(split_lines(text)).alias("_pos", out)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(number), out
    )


# Order values per numbering bucket: a group larger than this is numbered in several tasks.
NUMBERING_BUCKET = 1 << 14


def number_lines(df: DataFrame, group: str = "sheet_id", order: str = "line_no", out: str = "row_number",
                 bucket_size: int = NUMBERING_BUCKET, copies: bool = False) -> DataFrame:
    """Number the rows of each group from 1 by ``order``, with no gaps.

    Rows are numbered inside buckets of ``bucket_size`` consecutive order values, and each
    bucket is offset by the row counts of the group's earlier buckets.  A group of any size is
    thus spread over many tasks; the offsets come from a count per bucket.  With ``copies``, rows
    equal in ``group`` and ``order`` are copies, and one of them stays.

    Only one shuffle carries whole rows: removal of copies, numbering and the join with the offsets
    all use its partitions.  The key is a struct, in which nulls are equal.
    """
    bucket = F.coalesce(F.floor(F.col(order) / F.lit(bucket_size)), F.lit(-1))
    rows = df.withColumn("_unit", F.struct(F.col(group).alias("g"), bucket.alias("b"))).repartition("_unit")
    if copies:
        rows = rows.dropDuplicates(["_unit", order])
    before = Window.partitionBy("_unit.g").orderBy("_unit.b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_unit").agg(F.count(F.lit(1)).alias("_n")).select(
        "_unit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_unit").orderBy(F.col(order).asc()))
    return rows.withColumn("_local", local).join(offsets, "_unit").withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("int")).drop("_unit", "_local", "_offset")


def verse_number(row_number: str = "row_number", sentences_in_verse: int = 4):
    """Verse of a numbered sentence: rows 1..n form verse 1, n+1..2n verse 2, and so on."""
    if sentences_in_verse <= 0:
        raise ValueError("sentences_in_verse must be positive")
    return (F.floor((F.col(row_number) - 1) / sentences_in_verse) + 1).cast("int")


def assign_verse_numbers(df: DataFrame, row_number: str = "row_number", sentences_in_verse: int = 4,
                         out: str = "verse_id") -> DataFrame:
    """Add the verse number of each numbered sentence; ``sentences_in_verse`` must be positive."""
    return df.withColumn(out, verse_number(row_number, sentences_in_verse))


def unite_words(words: DataFrame, keys: Sequence[str], pos: str = "pos", word: str = "word",
                carry: Sequence[str] = (), out: str = "sentence") -> DataFrame:
    """Join the words of each key group with single spaces in position order; nulls are skipped."""
    carried = [F.min_by(c, pos).alias(c) for c in carry]
    ordered = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(word).alias("w"))))
    return words.groupBy(*keys).agg(*carried, F.concat_ws(" ", ordered.getField("w")).alias(out))


def assemble_verses(sentences: DataFrame, group: str = "sheet_id", row_number: str = "row_number",
                    sentence: str = "sentence", label: str = "genre", sentences_in_verse: int = 4,
                    verse_id: str = "verse_id", out: str = "verse") -> DataFrame:
    """Group consecutive sentences into verses of words.

    Per (group, verse): the label of the lowest row number, and the sentences in row order
    joined by single spaces, then split at each single space with empty pieces kept.
    """
    numbered = sentences.withColumn(verse_id, verse_number(row_number, sentences_in_verse))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(row_number).alias("r"), F.col(sentence).alias("s"))))
    return numbered.groupBy(group, verse_id).agg(
        F.min_by(label, row_number).alias(label),
        F.split(F.concat_ws(" ", ordered.getField("s")), " ", -1).alias(out),
    )


def unite_lines(lines: DataFrame, group: str = "sheet_id", order: str = "line_no", line: str = "line",
                out: str = "lyrics") -> DataFrame:
    """One text per group: its lines in order, joined by line breaks, and their number ``n_lines``.

    Equal deliveries of a line are combined before the only shuffle; null lines are left out, and a
    group without any other line has a null text.
    """
    held = F.collect_set(F.when(F.col(line).isNotNull(), F.struct(F.col(order), F.col(line))))
    return lines.groupBy(group).agg(F.array_sort(held).alias("_lines")).select(
        group, F.size("_lines").cast("bigint").alias("n_lines"),
        F.when(F.size("_lines") > 0, F.array_join(F.col("_lines").getField(line), "\n")).alias(out))


def chunk_verses(line_words: str, sentences_in_verse: int = 4):
    """Cut an array of per-line word lists into verses of ``sentences_in_verse`` lines.

    Returns an array of structs ``(verse_id, words)``; line ``k`` (1-based) falls in verse
    ``floor((k - 1) / n) + 1``.  Runs inside one row, so it needs no shuffle.
    """
    n = sentences_in_verse
    if n <= 0:
        raise ValueError("sentences_in_verse must be positive")
    lw = F.col(line_words)
    count = F.ceil(F.size(lw) / F.lit(n)).cast("int")
    ids = F.sequence(F.lit(1), F.greatest(count, F.lit(1)))
    return F.when(
        F.size(lw) > 0,
        F.transform(
            ids,
            lambda v: F.struct(
                v.cast("int").alias("verse_id"),
                F.flatten(F.slice(lw, (v - 1) * n + 1, n)).alias("words"),
            ),
        ),
    )
