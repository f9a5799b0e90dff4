"""Training and scoring on a small made-up corpus whose genres use separate vocabularies."""

import numpy as np
import pyarrow as pa
import pytest
from refrain.operators.embedding import TASKS_PER_CORE, _add_up, average_vectors, learn_parts, learn_vectors, mean_vectors, skip_gram, vector_model, word2vec


def test_a_model_takes_only_the_vectors_of_its_own_parts(spark):
    rows = [(1, 0, 0, ["a", "b", "a"]), (2, 0, 1, ["b", "c"]), (3, 0, 2, ["d", "a", ""]), (4, 0, 2, [])]
    verses = spark.createDataFrame(rows, "row_id long, verse_id int, fold int, verse array<string>")
    parts = learn_parts(verses, 4, "fold").persist()
    found = {r["word"]: r["vector"] for r in mean_vectors(parts.filter("part <> 1"), 4).collect()}
    alone = {r["word"]: r["vector"] for r in learn_vectors(verses.filter("fold = 0"), 4).collect()}
    assert set(found) == {"a", "b", "d", ""} and found["b"] == alone["b"]
    model = vector_model(mean_vectors(parts.filter("part <> 1"), 4), word2vec(4))
    assert model.transform(verses.filter("row_id = 2")).first()["features"].toArray() == pytest.approx([x / 2 for x in found["b"]], abs=1e-7)


def test_average_vectors(spark):
    verses = spark.createDataFrame([(1, 0, ["a", "a", "b", "x"]), (2, 0, ["x"]), (3, 0, [])], "row_id long, verse_id int, verse array<string>")
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, 0.0])], "word string, vector array<double>")
    for limit in (0, 1000):
        found = {r["row_id"]: r["features"] for r in average_vectors(verses, vectors, 2, broadcast_bytes=limit).collect()}
        assert found == {1: [1.5, 1.0], 2: [0.0, 0.0], 3: [0.0, 0.0]}


def test_accuracy_of_no_verses(spark):
    from refrain.operators.classify import accuracy_summary

    empty = spark.createDataFrame([], "label double, prediction double")
    r = accuracy_summary(empty).first()
    assert (r["n_verses"], r["n_correct"], r["accuracy"], r["majority_share"]) == (0, 0, None, None)
    some = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)], "label double, prediction double")
    r = accuracy_summary(some).first()
    assert (r["n_verses"], r["n_correct"]) == (3, 2) and r["majority_share"] == 2 / 3


def test_vectors_of_many_shards_are_added_up_before_they_are_shuffled(spark):
    most = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    verses = spark.range(most).selectExpr("id AS row_id", "0 AS verse_id", "array('a', concat('b', id % 3)) AS verse")
    found = learn_parts(verses, 2, rows_per_shard=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [part#" in plan and f"], {most}" in plan
    rows = {r["word"]: r["shards"] for r in found.collect()}
    assert set(rows) == {"a", "b0", "b1", "b2"} and rows["a"] <= most and max(rows.values()) == rows["a"]


def test_tasks_learn_from_equally_many_shards_of_few_parts(spark):
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    verses = spark.range(30 * tasks).selectExpr("id AS row_id", "0 AS verse_id", "array('a') AS verse", "id % 3 AS fold")
    found = learn_parts(verses, 2, "fold", rows_per_shard=10)
    # What a task adds up is one row for each part that it has seen.
    dealt = found._jdf.queryExecution().optimizedPlan().toString()
    assert "direct_shuffle_partition_id(task#" in dealt and f", {tasks}" in dealt
    rows = found.collect()
    assert len(rows) == 3 and 2.5 * tasks < sum(r["shards"] for r in rows) <= 3 * tasks


def test_rows_of_a_key_are_added_up_however_few_are_held():
    batch = pa.RecordBatch.from_pydict({"part": [0, 1, 0, None], "word": ["a", "a", "a", ""], "shards": [1, 1, 2, 1],
                                        "total": [[1, 2], [3, 4], [5, 6], [7, 8]]})
    for held in (1, 5, 100):
        found = [row for out in _add_up(["part", "word"], True, held)(iter([batch, batch])) for row in out.to_pylist()]
        assert sorted(((r["part"], r["word"], r["shards"], r["total"]) for r in found), key=str) == [
            (0, "a", 6, [12, 16]), (1, "a", 2, [6, 8]), (None, "", 2, [14, 16])]
        parts = [row for out in _add_up(["part", "word"], False, held)(iter([batch, batch])) for row in out.to_pylist()]
        assert sum(r["total"][0] for r in parts) == 32 and len(parts) >= 3


def test_sizes_learned_together_equal_those_learned_alone():
    verses = [np.asarray(v, object) for v in (["a", "b", "a", "c"] * 20, ["c", "d"], ["a"])]
    words, both = skip_gram(verses, [3, 5], 1)
    assert list(words) == ["a", "b", "c", "d"]
    for size, vectors in zip((3, 5), both):
        assert np.array_equal(skip_gram(verses, [size], 1)[1][0], vectors)
