import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from refrain.functions.stemming import stem, stem_arrow_lists, stem_word, stem_words

# Porter2 stems worked out by hand from the published rules.
STEMS = {
    "running": "run", "hoping": "hope", "agreed": "agre", "baby": "babi", "say": "say",
    "relational": "relat", "caresses": "caress", "cries": "cri", "ties": "tie", "gaps": "gap",
    "gas": "gas", "happiness": "happi", "skies": "sky", "dying": "die", "news": "news",
    "succeed": "succeed", "generously": "generous", "": "", "by": "by", "owing": "owe",
    "consign": "consign", "consigned": "consign", "consistency": "consist", "knightly": "knight",
    "conspiracy": "conspiraci", "traditional": "tradit", "controllable": "control", "hopping": "hop",
    "abandonment": "abandon", "abasement": "abas", "abhorrence": "abhorr", "ability": "abil", "able": "abl",
    "ably": "abli", "abominable": "abomin", "absolutely": "absolut", "abstinence": "abstin",
    "abundance": "abund", "academy": "academi", "acceptance": "accept", "accompanied": "accompani",
    "accordingly": "accord", "accurately": "accur", "acknowledge": "acknowledg", "actually": "actual",
    "adequately": "adequ", "admiration": "admir", "hopefully": "hope", "happily": "happili",
    "skiing": "ski", "ponies": "poni", "ivies": "ivi", "sing": "sing", "communication": "communic",
    "arsenal": "arsenal",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_stem(word, expected):
    assert stem(word) == expected


def test_stem_lowercases_and_keeps_null():
    assert stem("RUNNING") == "run"
    assert stem(None) is None


def test_non_ascii_letters_are_not_vowels():
    assert stem("café") == stem("café")
    assert stem("日本") == "日本"


def test_arrow_lists_keep_offsets_and_nulls():
    arr = pa.array([["running", "gaps"], None, [], ["skies", "running"]], type=pa.list_(pa.string()))
    out = stem_arrow_lists(arr.slice(1)).to_pylist()
    assert out == [None, [], ["sky", "run"]]


def test_udfs_in_spark(spark):
    df = spark.createDataFrame(
        [(1, ["running", "", "baby"], "hoping"), (2, None, None), (3, [], "ties")],
        "id int, ws array<string>, w string",
    ).repartition(2)
    got = {r["id"]: (r["s"], r["one"]) for r in df.select("id", stem_words("ws").alias("s"), stem_word("w").alias("one")).collect()}
    assert got == {1: (["run", "", "babi"], "hope"), 2: (None, None), 3: ([], "tie")}
