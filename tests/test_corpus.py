from pyspark.sql import functions as F

from refrain.functions.labels import canonical_name, decode_index, decode_index_upper
from refrain.operators.corpus import (
    assign_folds,
    drop_incomplete,
    filter_has_word,
    filter_known_labels,
    fit_label_index,
    normalize_genre_labels,
    rejection_reason,
    split_by_key,
    split_by_text_hash,
)

# Raw rows and whether corpus preparation keeps them (worked out by hand).
ROWS = [
    (1, "blue night", "JAZZ", True),
    (2, "123", "jazz", True),
    (3, "city beat", " Hip Hop ", True),
    (4, "loud road", "Rock", True),
    (5, "city beat", "hip-hop", False),
    (6, "sweet day", "\tPop", False),
    (7, "!!!", "pop", False),
    (8, "日本", "pop", False),
    (9, None, "pop", False),
    (10, "no label", None, False),
    (11, "quiet", "unknown", False),
]


def _raw(spark):
    return spark.createDataFrame([r[:3] for r in ROWS], "song_id bigint, lyrics string, genre string")


def test_row_filters_and_label_index(spark):
    df = normalize_genre_labels(_raw(spark))
    kept = filter_known_labels(filter_has_word(drop_incomplete(df)), "genre_text", domain=["pop", "jazz", "hip hop", "rock", "unknown"])
    assert sorted(r["song_id"] for r in kept.collect()) == [r[0] for r in ROWS if r[3]]
    assert fit_label_index(kept, "genre_text") == [("jazz", 2), ("hip hop", 1), ("rock", 1)]


def test_rejection_reasons(spark):
    out = _raw(spark).select("song_id", rejection_reason("lyrics", "genre").alias("r")).collect()
    reasons = {r["song_id"]: r["r"] for r in out}
    assert reasons[1] is None and reasons[3] is None
    assert reasons[5] == "unknown_genre" and reasons[6] == "unknown_genre"
    assert reasons[7] == "no_word_character" and reasons[8] == "no_word_character"
    assert reasons[9] == "null_lyrics" and reasons[10] == "null_genre" and reasons[11] == "unknown_genre"


def test_hash_split_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    one = {r["row_id"]: r["side"] for r in split_by_key(df.coalesce(1), "row_id").collect()}
    many = {r["row_id"]: r["side"] for r in split_by_key(df.repartition(7), "row_id").collect()}
    assert one == many
    share = sum(v == "train" for v in one.values()) / len(one)
    assert abs(share - 0.8) <= 0.02


def test_text_split_keeps_copies_together(spark):
    texts = [f"text {i % 300}" for i in range(1200)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "song_id bigint, lyrics string")
    sides = split_by_text_hash(df).groupBy("lyrics").agg(F.count_distinct("side").alias("k")).collect()
    assert all(r["k"] == 1 for r in sides)


def test_folds_balanced_and_stable(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    a = assign_folds(df).groupBy("fold").count().collect()
    counts = {r["fold"]: r["count"] for r in a}
    assert set(counts) == {0, 1, 2}
    assert all(abs(c - 1000) <= 3 * 3000 ** 0.5 for c in counts.values())
    again = {r["row_id"]: r["fold"] for r in assign_folds(df.repartition(5)).collect()}
    first = {r["row_id"]: r["fold"] for r in assign_folds(df).collect()}
    assert again == first


def test_label_lookups(spark):
    labels = ["pop", "rock", "hip hop"]
    df = spark.createDataFrame([(-1,), (0,), (2,), (3,)], "idx int")
    got = df.select("idx", decode_index("idx", labels).alias("g"), decode_index_upper("idx", labels).alias("u")).collect()
    assert [(r["g"], r["u"]) for r in got] == [
        (None, "PREDICTION_INDEX_OUT_OF_BOUNDS"), ("pop", "POP"), ("hip hop", "HIP HOP"), (None, "PREDICTION_INDEX_OUT_OF_BOUNDS")]


def test_canonical_names(spark):
    raw = ["Pop", "HIP HOP", " Pop", "Pop ", "\tPop", "hip-hop", "unknown", None, "rAp"]
    df = spark.createDataFrame([(x,) for x in raw], "g string")
    got = [r["c"] for r in df.select(canonical_name("g").alias("c")).collect()]
    assert got == ["POP", "HIP HOP", None, None, None, None, None, None, "RAP"]


def test_random_split_is_disjoint_and_complete(spark):
    from refrain.operators.corpus import random_split

    df = spark.range(0, 2000).coalesce(2)
    train, test = random_split(df, (0.8, 0.2), 42)
    a = {r["id"] for r in train.collect()}
    b = {r["id"] for r in test.collect()}
    assert not (a & b) and len(a | b) == 2000


def test_corpus_table_keeps_repeats_apart(spark, scratch):
    from refrain.plans.corpus import build_corpus_table

    # made-up raw rows: an exact copy, a tab-prefixed label, null fields and a junk text
    rows = [(1, "blue night", "Jazz"), (1, "blue night", "Jazz"), (2, "road", " ROCK "), (3, "x", "\tPop"),
            (4, None, "pop"), (5, "solo", None), (6, "!!!", "pop"), (7, "日本 rock", "rock")]
    raw = spark.createDataFrame(rows, "song_id bigint, lyrics string, genre string")
    build_corpus_table(spark, raw, scratch + "/corpus")
    table = spark.read.parquet(scratch + "/corpus/rows").collect()
    assert len(table) == 8 and len({r["row_id"] for r in table}) == 8
    reasons = sorted((r["song_id"], r["reason"]) for r in table if r["split"] == "rejected")
    assert reasons == [(3, "unknown_genre"), (4, "null_lyrics"), (5, "null_genre"), (6, "no_word_character")]
    labels = {r["genre"]: (r["label"], r["n_rows"]) for r in spark.read.parquet(scratch + "/corpus/labels").collect()}
    assert labels == {"jazz": (0.0, 2), "rock": (1.0, 2)}
    report = {r["split"]: r["n_rows"] for r in spark.read.parquet(scratch + "/corpus/report").collect()}
    assert report["all"] == 4


def test_empty_training_side_fails(spark, scratch):
    import pytest

    from refrain.plans import corpus as plans

    # made-up table in which no row passes preparation
    d = scratch + "/tables"
    spark.createDataFrame([(1, "!!!", "pop"), (2, "words", "soul")], "song_id bigint, lyrics string, genre string") \
        .write.parquet(d + "/song_lyrics.parquet")
    with pytest.raises(plans.EmptyTrainingSet):
        plans.prepare_training_corpus(spark, d)
    with pytest.raises(plans.EmptyTrainingSet):
        plans.corpus_split_stats(spark, d)
    assert sorted(r["reason"] for r in plans.dropped_rows_report(spark, d).collect()) == ["no_word_character", "unknown_genre"]


def test_row_ids_from_key_or_generated(spark):
    from refrain.operators.corpus import assign_row_ids

    df = spark.createDataFrame([(7, "a"), (7, "a"), (9, "b")], "song_id bigint, t string").repartition(3)
    generated = [r["row_id"] for r in assign_row_ids(df).collect()]
    assert len(set(generated)) == 3
    keyed = sorted(r["row_id"] for r in assign_row_ids(df, key="song_id").collect())
    assert keyed == [7, 7, 9]


def test_verses_do_not_depend_on_partitioning(spark):
    from refrain.operators.verses import document_verses, line_verses

    # made-up lyrics with blank lines, repeats and stop words
    texts = ["The night\n\nis young\nand so are we", "running running\r\nfast", "", "of the and", "x y z\n" * 9]
    df = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "row_id bigint, lyrics string, label double")
    for build in (document_verses, line_verses):
        one = sorted(map(tuple, build(df.coalesce(1)).collect()))
        many = sorted(map(tuple, build(df.repartition(4)).collect()))
        assert one == many and len(one) >= 3
