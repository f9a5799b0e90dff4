"""Nearest neighbours, merged corpora, explained predictions and CSV output, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from refrain.plans.merge import merge_corpora
from refrain.sources.csv import read_text_csv, write_text_csv

SCHEMA = "song_id long, features array<double>"


def test_merged_corpora(spark):
    schema = "id long, lyrics string, genre string"
    songs = spark.createDataFrame([(5, "Love, me", "Pop"), (5, "Love, me", "Pop"), (3, "love  ME", "rock "), (7, "alone", "jazz"), (8, "x", None),
                                   (9, "123", "pop"), (10, None, "pop")], schema)
    sheets = spark.createDataFrame([(1, "love me!", "rock"), (2, "New\nsong", "pop"), (4, "love me", "polka")], schema)
    found = sorted(map(tuple, merge_corpora(songs, sheets).collect()))
    assert found == [("New\nsong", "pop", 0, 1, 1), ("alone", "jazz", 1, 0, 1), ("love  ME", "rock", 2, 1, 2)]
    assert merge_corpora(songs.limit(0), sheets.limit(0)).count() == 0


def test_written_csv_reads_back(spark, scratch):
    rows = [('a "b", c\r\nd', "pop"), (" x\t", None), ("\\", 'r"')]
    write_text_csv(spark.createDataFrame(rows, "lyrics string, genre string"), f"{scratch}/csv")
    assert sorted(map(tuple, read_text_csv(spark, f"{scratch}/csv", ["lyrics", "genre"]).collect()), key=str) == sorted(rows, key=str)
