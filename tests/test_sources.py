import gzip
import os

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from refrain.operators.transformers import LyricsToVerse
from refrain.sources.csv import read_lyrics_csv, read_text_csv
from refrain.sources.models import load_pipeline, save_model
from refrain.sources.tables import fingerprint, publish, spread, workspace

# A made-up CSV with a quoted line break, doubled quotes with a comma, and an empty quoted field.
CSV_TEXT = 'lyrics,genre\n"line one\nline two",POP\n"say ""hi"", now",ROCK\n"",JAZZ\n'


def test_csv_keeps_quoted_records_whole(spark, scratch):
    path = os.path.join(scratch, "corpus.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(CSV_TEXT)
    rows = read_text_csv(spark, path, ["lyrics", "genre"]).collect()
    assert [(r["lyrics"], r["genre"]) for r in rows] == [
        ("line one\nline two", "POP"), ('say "hi", now', "ROCK"), (None, "JAZZ")]


def test_csv_reads_digits_as_text(spark, scratch):
    path = os.path.join(scratch, "songs.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('song_id,lyrics,genre\n7,123,pop\n8,"a\r\nb",rock\n')
    rows = read_lyrics_csv(spark, path, ["song_id", "lyrics", "genre"]).collect()
    assert [(r["song_id"], r["lyrics"]) for r in rows] == [(7, "123"), (8, "a\r\nb")]


def test_verse_stage_saves_and_loads(spark, scratch):
    df = spark.createDataFrame([(1, "Running dogs and cats"), (2, None)], "id int, lyrics string")
    model = Pipeline(stages=[LyricsToVerse(inputCol="lyrics", outputCol="verse")]).fit(df)
    save_model(model, os.path.join(scratch, "m"))
    save_model(model, os.path.join(scratch, "m"))
    again = load_pipeline(os.path.join(scratch, "m"))
    got = {r["id"]: r["verse"] for r in again.transform(df).collect()}
    assert got == {1: ["run", "dog", "cat"], 2: []}
    plain = LyricsToVerse(inputCol="lyrics", outputCol="w", stem=False).transform(df)
    assert plain.filter("id = 1").first()["w"] == ["running", "dogs", "cats"]


def test_publish_keeps_first_copy(spark):
    target = workspace(spark, "test-publish", fingerprint(spark, [], nonce=os.getpid()))
    calls = []

    def build(tmp):
        calls.append(tmp)
        spark.range(3).write.parquet(tmp)

    assert publish(spark, build, target) == target
    assert publish(spark, build, target) == target
    assert len(calls) == 1 and spark.read.parquet(target).count() == 3


def test_spread_only_small_inputs(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2


def test_separate_text_stages_equal_the_combined_stage(spark, scratch):
    from refrain.operators.transformers import verse_stages

    # made-up lyrics, including null and wordless texts
    df = spark.createDataFrame([(1, "Running dogs, and CATS!"), (2, "the of"), (3, ""), (4, None)], "id int, lyrics string")
    model = Pipeline(stages=verse_stages("lyrics", "v")).fit(df)
    save_model(model, os.path.join(scratch, "stages"))
    staged = {r["id"]: r["v"] for r in PipelineModel.load(os.path.join(scratch, "stages")).transform(df).collect()}
    combined = {r["id"]: r["verse"] for r in LyricsToVerse().transform(df).collect()}
    assert staged == {1: ["run", "dog", "cat"], 2: [], 3: [""], 4: None}
    assert {k: v for k, v in staged.items() if v is not None} == {k: v for k, v in combined.items() if k != 4}


def test_publish_keeps_the_winner_of_a_race(spark):
    target = workspace(spark, "test-race", fingerprint(spark, [], nonce=os.getpid()))

    def build(tmp):
        spark.range(5).write.parquet(target)
        spark.range(3).write.parquet(tmp)

    assert publish(spark, build, target) == target
    assert spark.read.parquet(target).count() == 5
    assert not [n for n in os.listdir(target.replace("file:", "")) if n.startswith("_") and "tmp" in n]


def test_command_line_lists_and_runs_jobs(spark, sf001, scratch):
    from refrain.__main__ import JOBS, main

    assert "train" in JOBS and "score-stream" in JOBS
    out = os.path.join(scratch, "labels")
    assert main(["labels", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 8


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('genre,lyrics,song_id\npop,"one\ntwo",5\n')
    assert [tuple(r) for r in read_lyrics_csv(spark, scratch, ["song_id", "lyrics", "genre"]).collect()] == [(5, "one\ntwo", "pop")]


def test_csv_files_may_differ_in_their_columns(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('genre,lyrics\npop,"one\ntwo"\n')
    with open(f"{scratch}/b.csv", "w") as f:
        f.write('lyrics,year,genre\n"a, ""b""",1999,jazz\n')
    with gzip.open(f"{scratch}/c.csv.gz", "wt") as f:
        f.write("\ufefflyrics,genre\nx,rock\n")
    open(f"{scratch}/empty.csv", "w").close()
    rows = {tuple(r) for r in read_text_csv(spark, scratch, ["lyrics", "genre"]).collect()}
    assert rows == {("one\ntwo", "pop"), ('a, "b"', "jazz"), ("x", "rock")}
    with pytest.raises(ValueError, match="year"):
        read_text_csv(spark, scratch, ["lyrics", "year"])


def test_digest_changes_with_the_table(spark, scratch):
    table = f"{scratch}/t.parquet"
    spark.range(10).repartition(3).write.parquet(table)
    first = fingerprint(spark, [table], size=1)
    assert first == fingerprint(spark, [table], size=1) != fingerprint(spark, [table], size=2)
    spark.range(1).write.mode("append").parquet(table)
    assert first != fingerprint(spark, [table], size=1)
