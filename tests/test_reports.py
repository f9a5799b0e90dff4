"""Reports on small made-up tables, with every expected row written out."""

import datetime

import pytest

from refrain.functions.text import GENRES
from refrain.operators.stats import genre_token_counts, verse_length_stats
from refrain.plans import quality

DAY = [datetime.datetime(2024, 1, d) for d in range(1, 5)]


def test_cover_label_conflicts(spark, scratch):
    rows = [(1, "same words", "pop"), (1, "same words", "pop"), (2, "same words", " Rock "), (3, "other words", "pop"),
            (4, "other words", "pop"), (5, None, "pop"), (6, "same words", "soul")]
    assert {"pop", "rock"} < set(GENRES)
    spark.createDataFrame(rows, "song_id bigint, lyrics string, genre string").write.parquet(f"{scratch}/song_lyrics.parquet")
    got = quality.cover_label_conflicts(spark, scratch).collect()
    assert [tuple(r)[1:] for r in got] == [(3, 2, {"pop": 2, "rock": 1})]


def test_genre_token_counts(spark):
    # "the" is a stop word; two spaces and an empty text each give an empty token, digits vanish
    rows = [("guitar the fire", "rock", 0.0), ("guitar the fire", "rock", 0.0), ("", "pop", 1.0), ("love  dance", "pop", 1.0),
            ("the the", "jazz", 2.0)]
    got = {tuple(r) for r in genre_token_counts(spark.createDataFrame(rows, "lyrics string, genre string, label double")).collect()}
    assert got == {("rock", 0.0, 2, 4), ("pop", 1.0, 2, 4), ("jazz", 2.0, 1, 0)}


def test_verse_length_stats(spark):
    rows = [("pop", ["a", "b"]), ("pop", ["a", "b"]), ("pop", [""]), ("rock", ["x"] * 1001), ("rock", ["x"] * 1000), ("jazz", None)]
    got = {r["genre"]: tuple(r)[1:] for r in verse_length_stats(spark.createDataFrame(rows, "genre string, verse array<string>")).collect()}
    # verses, shortest, longest, mean, over 1000 words
    assert got == {"pop": (3, 1, 2, pytest.approx(5 / 3), 0), "rock": (2, 1000, 1001, 1000.5, 1)}
