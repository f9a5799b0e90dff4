import random

import pytest
from pyspark.sql import functions as F

from refrain.functions.stemming import stem_words
from refrain.functions.text import text_to_words
from refrain.operators.lines import (
    assemble_verses,
    assign_verse_numbers,
    number_lines,
    split_into_lines,
    unite_words,
)
from refrain.operators.verses import document_verses, feed_verses, line_verses
from refrain.operators.words import explode_words


def test_assemble_verses_in_any_order(spark):
    rows = [(1, 1, "a b"), (1, 2, "c"), (1, 3, "d"), (1, 4, "e"), (1, 5, "f g"), (2, 1, "x"), (2, 6, "y"), (3, 1, "p  q")]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame([(i, r, 0.0, s) for i, r, s in rows], "sheet_id bigint, row_number int, label double, sentence string")
    out = assemble_verses(df.repartition(3), label="label").collect()
    got = {(r["sheet_id"], r["verse_id"]): r["verse"] for r in out}
    assert got == {
        (1, 1): ["a", "b", "c", "d", "e"], (1, 2): ["f", "g"],
        (2, 1): ["x"], (2, 2): ["y"],
        (3, 1): ["p", "", "q"],
    }


def test_verse_size_must_be_positive(spark):
    df = spark.createDataFrame([(1, 1)], "sheet_id bigint, row_number int")
    with pytest.raises(ValueError):
        assign_verse_numbers(df, sentences_in_verse=0)


def test_number_lines_skips_gaps(spark):
    df = spark.createDataFrame([(1, 7), (1, 2), (1, 3), (2, 10)], "sheet_id bigint, line_no int")
    got = sorted((r["sheet_id"], r["line_no"], r["row_number"]) for r in number_lines(df).collect())
    assert got == [(1, 2, 1), (1, 3, 2), (1, 7, 3), (2, 10, 1)]


def test_number_lines_across_buckets_equals_one_window(spark):
    import random as _r
    rng = _r.Random(2)
    rows = [(1, n) for n in rng.sample(range(1, 5000), 900)] + [(2, n) for n in rng.sample(range(1, 300), 40)]
    df = spark.createDataFrame(rows, "sheet_id bigint, line_no int").repartition(5)
    small = {(r["sheet_id"], r["line_no"]): r["row_number"] for r in number_lines(df, bucket_size=64).collect()}
    for sheet in (1, 2):
        ordered = sorted(n for s_, n in rows if s_ == sheet)
        assert [small[(sheet, n)] for n in ordered] == list(range(1, len(ordered) + 1))


def test_unite_after_explode_equals_array_form(spark):
    texts = ["The night is young\nand so are we", "", "  double  spaces here", "don't stop believing", None, "日本 rock"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_id bigint, lyrics string")
    words = df.select("row_id", stem_words(text_to_words("lyrics")).alias("w"))
    exploded = explode_words(words, "w", ("row_id",))
    united = unite_words(exploded.repartition(4), ("row_id",), "pos", "word")
    joined = {r["row_id"]: r["sentence"] for r in united.collect()}
    arrays = {r["row_id"]: r["w"] for r in words.collect()}
    for rid, ws in arrays.items():
        if ws:
            assert joined[rid] == " ".join(ws)
        else:
            assert rid not in joined


def test_document_verses_drop_rows_without_words(spark):
    df = spark.createDataFrame([(1, "running dogs", 0.0), (2, "the and of", 1.0), (3, "", 1.0)], "row_id bigint, lyrics string, label double")
    got = {r["row_id"]: r["verse"] for r in document_verses(df).collect()}
    assert got == {1: ["run", "dog"], 3: [""]}


def test_line_verses_keep_numbers_before_filtering(spark):
    text = "one\n\nthree\nthe\nfive\nsix\nthe and\nof"
    df = spark.createDataFrame([(1, text, 0.0)], "row_id bigint, lyrics string, label double")
    lines = {r["line_no"]: r["line"] for r in split_into_lines(df, "lyrics").collect()}
    assert lines[2] == "" and lines[8] == "of"
    got = {r["verse_id"]: r["verse"] for r in line_verses(df).collect()}
    assert got == {1: ["one", "", "three"], 2: ["five", "six"]}


def test_feed_verses_collapse_repeats_and_renumber(spark):
    # made-up line feed: sheet 1 has a repeated line, a gap and a junk line
    rows = [
        (1, 1, "running man", "Pop"), (1, 1, "running man", "Pop"), (1, 3, "!!!", "Pop"),
        (1, 4, "second line", "Pop"), (1, 5, "third", "Pop"), (1, 6, "fourth", "Pop"), (1, 7, "fifth", "Pop"),
        (2, 1, "other sheet", "r&b"),
    ]
    df = spark.createDataFrame(rows, "sheet_id bigint, line_no int, line string, genre string")
    got = {(r["sheet_id"], r["verse_id"]): (r["genre"], r["verse"]) for r in feed_verses(df).collect()}
    assert got == {(1, 1): ("pop", ["run", "man", "second", "line", "third", "fourth"]), (1, 2): ("pop", ["fifth"])}
    scored_all = {(r["sheet_id"], r["verse_id"]) for r in feed_verses(df, domain=None).collect()}
    assert (2, 1) in scored_all
