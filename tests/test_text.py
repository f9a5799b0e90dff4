import random

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from refrain.functions.text import (
    ENGLISH_STOP_WORDS,
    clean_text,
    remove_stop_words,
    split_lines,
    text_to_words,
    tokenize,
)

# Cleaning, tokens and stop words worked out by hand: input, cleaned, tokens, words.
CASES = [
    ("I'm we'll she'll it's can't", "im well shell its cant", ["im", "well", "shell", "its", "cant"], ["im", "well", "shell", "cant"]),
    (" a  b \n", " a  b \n", ["", "a", "", "b"], ["", "", "b"]),
    ("one\r\ntwo", "one\r\ntwo", ["one", "", "two"], ["one", "", "two"]),
    ("love - you", "love  you", ["love", "", "you"], ["love", ""]),
    ("Café-au_lait Ⅷ 日本", "caféaulait ⅷ 日本", ["caféaulait", "ⅷ", "日本"], ["caféaulait", "ⅷ", "日本"]),
    ("x y", "xy", ["xy"], ["xy"]),
    ("", "", [""], [""]),
    ("123", "", [""], [""]),
    ("1 2", " ", [], []),
    ("The and OF", "the and of", ["the", "and", "of"], []),
    ("It’s ROCK\tand\x0broll\x0cnow", "its rock\tand\x0broll\x0cnow", ["its", "rock", "and", "roll", "now"], ["rock", "roll"]),
]


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_clean_tokenize_and_stop_words(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    out = df.select("i", clean_text("t").alias("c")).select(
        "i", "c", tokenize("c").alias("tok")).select("i", "c", "tok", remove_stop_words("tok").alias("w"))
    got = {r["i"]: (r["c"], r["tok"], r["w"]) for r in out.collect()}
    for i, (_, cleaned, tokens, words) in enumerate(CASES):
        assert got[i] == (cleaned, tokens, words), CASES[i][0]


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    r = df.select(clean_text("t").alias("c"), tokenize(clean_text("t")).alias("tok"), text_to_words("t").alias("w")).first()
    assert r["c"] is None and r["tok"] is None and r["w"] is None


def _random_texts(n, seed=7):
    rng = random.Random(seed)
    alphabet = ["a", "b", "The", "and", "é", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "x", "don't", "its", "Ⅷ", "日"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_tokenize_matches_spark_ml_tokenizer(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_random_texts(400))], "i int, t string")
    ours = df.select("i", tokenize("t").alias("ours"))
    ml = Tokenizer(inputCol="t", outputCol="ml").transform(df).select("i", "ml")
    rows = ours.join(ml, "i").collect()
    assert all(r["ours"] == r["ml"] for r in rows)


def test_stop_words_match_spark_ml_remover(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_random_texts(400, 11))], "i int, t string")
    tokens = df.select("i", tokenize(clean_text("t")).alias("tokens"))
    ours = tokens.select("i", remove_stop_words("tokens").alias("ours"))
    ml = StopWordsRemover(inputCol="tokens", outputCol="ml").transform(tokens).select("i", "ml")
    rows = ours.join(ml, "i").collect()
    assert all(r["ours"] == r["ml"] for r in rows)


@pytest.mark.parametrize("text,lines", [
    ("a\nb", ["a", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a\n\nb\n", ["a", "", "b"]),
    ("a\n\n", ["a", ""]),
    ("", [""]),
    ("\n", [""]),
    (" x \t", [" x \t"]),
])
def test_split_lines(spark, text, lines):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(split_lines("t").alias("l")).first()["l"] == lines


def test_drop_empty_tokens(spark):
    df = spark.createDataFrame([(" a  b \n",), ("",), (None,)], "t string")
    got = [r["w"] for r in df.select(text_to_words("t", drop_empty=True).alias("w")).collect()]
    assert got == [["b"], [], None]


def test_combined_words_equal_the_separate_steps(spark):
    # made-up texts: whitespace-only, control characters, empty, mixed case and stop words
    texts = _random_texts(600, 23) + [" ", "\t\n", "", "\x01 a", "a\x01", "THE End ", None, "\x0b\x0c"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    combined = df.select("i", text_to_words("t").alias("w"))
    separate = df.select("i", remove_stop_words(tokenize(clean_text("t"))).alias("s"))
    rows = combined.join(separate, "i").collect()
    assert len(rows) == len(texts)
    assert all(r["w"] == r["s"] for r in rows)


def test_tokenize_cleaned_equals_tokenize_on_cleaned_text(spark):
    from refrain.functions.text import tokenize_cleaned

    texts = _random_texts(600, 31) + [" ", "", "\t", None, "x\r\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_text("t").alias("c"))
    rows = df.select("i", tokenize("c").alias("a"), tokenize_cleaned("c").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
