"""The pipeline's stages and their chain, on small documents made up for the tests."""

import random

import corpus_pipeline as pipeline
from refrain.llm.tokens import tokenizer_json, word_cache

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
COMMON = {"en": "the and of with that", "de": "der und von mit dass"}


def table(spark, texts):
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t)) for i, (t, lang) in enumerate(texts)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def prose(rng, lang, n=60):
    return " ".join(rng.choice(COMMON[lang].split()) + rng.choice(["", "", str(rng.randrange(999))]) for _ in range(n))


def test_predicted_language_replaces_the_label(spark):
    rng = random.Random(1)
    texts = [(prose(rng, lang), lang) for lang in COMMON for _ in range(60)]
    texts += [(prose(rng, "en"), "de"), (prose(rng, "de"), None), (None, "en"), ("12 !", "en"), ("", None)]
    docs = table(spark, texts)
    found = by_id(pipeline.identify_language(spark, docs, ""))
    assert set(found) == set(range(122)) and found[0].asDict().keys() == set(docs.columns)
    assert (found[120]["lang"], found[121]["lang"]) == ("en", "de")


def test_copies_and_passages_go(spark):
    rng = random.Random(2)
    base, shared = prose(rng, "en", 200), prose(rng, "de", 30)
    docs = table(spark, [(base, "en"), (base, "en"), (base + " end", "en"), (f"{prose(rng, 'en')} {shared}", "en"), (f"{shared} {prose(rng, 'de')}", "de"),
                         (shared, "de"), ("short", None)])
    exact = pipeline.drop_exact_copies(spark, docs, "")
    assert set(by_id(exact)) == {1, 2, 3, 4, 5, 6}
    near = pipeline.drop_near_copies(spark, exact, "")
    assert {1, 3, 4, 5, 6} <= set(by_id(near)) <= {1, 2, 3, 4, 5, 6}
    cut = by_id(pipeline.cut_repeated_passages(spark, exact, ""))
    assert 5 not in cut and shared in cut[3]["text"] and shared not in cut[4]["text"]
    assert cut[2]["text"] == "end" or len(cut[2]["text"]) < len(base)
    assert cut[4]["n_chars"] == len(cut[4]["text"]) and cut[6]["text"] == "short"


def test_run_packs_what_is_kept(spark, scratch):
    rng = random.Random(3)
    texts = [(prose(rng, lang), lang) for lang in COMMON for _ in range(30)] + [(None, None), ("", "en"), ("1 2 3", "en")]
    texts.append(texts[0])
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in rows} == {*range(1, 60), 63}
    ids, _ = word_cache(tokenizer_json("byte_bpe_50k.json")).encode([texts[1][0]], 0)
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) == len(ids)
    table(spark, [("", None)]).limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
