"""Text operators against plain-Python versions, on small texts made up for the tests."""

import gc
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from refrain.llm import bitmaps
from refrain.llm.exact import exact_groups
from refrain.llm.fingerprints import BkTree, near_copies
from refrain.llm.language import FAMILIES, UNKNOWN, identify_languages
from refrain.llm.packing import pack_documents, place
from refrain.llm.passages import without_repeats
from refrain.llm.pieces import PieceModel, piece_report
from refrain.llm.token_files import Code, code_lengths, encode_texts, read_token_files, write_token_files
from refrain.llm.tokens import WordCache, split_words, tokenizer_json, word_cache, word_encoder

# Column names that clash with those the operators use inside; the values mean nothing.
SCHEMA = "doc_id long, text string, lang string, hash int, node int, line string, size int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, long = prose(60), prose(4000)
    found = [prose(rng.randint(1, 200)) for _ in range(60)]
    found += [f"{prose(12)}\n{shared} {prose(9)}" for _ in range(12)] + [found[3]] * 5 + [long, long + " end"]
    found += [None, None, "", " ", "\n\n", "a", "word " * 90, "  two  blanks   three \n mixed", "Ünï çødé 日本語 🎉", "x\x01 y",
              shared.upper(), "one two three four", "one two three four!"]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, 2, "x", 3) for i, t in texts.items()], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_groups(docs, texts, keep, pick):
    same = {}
    for i, t in texts.items():
        same.setdefault(t or "", []).append(i)
    found = by_id(exact_groups(docs, keep=keep))
    assert len(found) == len(texts)
    for i, t in texts.items():
        group, r = same[t or ""], found[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (pick(group), len(group), i == pick(group))
        assert r["text_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()


def test_exact_groups_do_not_depend_on_the_filter(docs, monkeypatch):
    rows = lambda: sorted(map(tuple, exact_groups(docs).collect()))
    expected = rows()
    monkeypatch.setattr(bitmaps, "SLOTS", 2)  # nearly every text may now have a copy
    assert rows() == expected


def test_exact_groups_of_odd_rows(spark):
    odd = [(1, "a"), (1, "a"), (2, None), (3, ""), (None, "b"), (None, "b"), (None, "c"), (4, "c"), (None, "d"), (5, "e")]
    found = exact_groups(spark.createDataFrame(odd, "doc_id long, text string")).drop("text_sha256").collect()
    expected = [(1, 1, 2, True)] * 2 + [(2, 2, 2, True), (3, 2, 2, False)] + [(None, None, 2, True)] * 2 + [
        (None, 4, 2, False), (4, 4, 2, True), (None, None, 1, True), (5, 5, 1, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_only_texts_with_copies_are_shuffled(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.greatest("id", F.lit(9))).alias("text"))
    found = exact_groups(docs)
    assert found.where("group_size = 10").count() == 10
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "LeftAnti" in plan
    assert "hashpartitioning(hash" not in plan  # that would move every text


def test_key_blocks_equal_the_bitmap(spark):
    keys = np.random.default_rng(4).integers(-2 ** 63, 2 ** 63 - 1, 3000)
    table = spark.createDataFrame([(int(k),) for k in keys], "key long")
    held = table.where("key % 3 = 0")
    near = table.select(F.explode(F.array("key", F.col("key").bitwiseXOR(1), F.col("key").bitwiseXOR(8))).alias("key"))
    found = {r["key"] for r in near.join(F.broadcast(bitmaps.key_blocks(held, "key")), bitmaps.in_blocks("key"), "left_semi").collect()}
    every = np.array([r["key"] for r in near.collect()])
    assert found == set(every[bitmaps.may_contain(bitmaps.key_bitmap(held, "key"), every)].tolist()) >= {r["key"] for r in held.collect()}


def test_repeated_passages_are_cut(docs, texts):
    seen, expected = set(), {}
    for i, t in sorted(texts.items()):
        w, gone = words(t), set()
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        kept = [x for k, x in enumerate(w) if k not in gone]
        expected[i] = (len(w), len(gone), kept)
    found = by_id(without_repeats(docs, carry=["lang"]))
    assert len(found) == len(texts)
    for i, (n, removed, kept) in expected.items():
        r = found[i]
        assert (r["n_words"], r["n_removed"], words(r["text"])) == (n, removed, kept)
        assert r["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert r["lang"] == "en" and (removed or r["text"] == texts[i])


def test_fingerprint_groups(docs, texts):
    def simhash(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(w[i: i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    found = by_id(near_copies(docs))
    assert {i: (int(r["fingerprint"], 16), r["component_id"]) for i, r in found.items()} == {i: (prints[i], group[i]) for i in prints}


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BkTree(values[0])
    for i, v in enumerate(values[1:], 1):
        assert sorted(tree.add(v, 2)) == [j for j in range(i) if (values[j] ^ v).bit_count() <= 2]


def test_words_are_cut_where_encoding_is_independent(texts):
    from tokenizers import Tokenizer

    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_str(tokenizer_json(name))
        every = [t or "" for t in texts.values()] + ["<|endoftext|> a", "a   b", " \n  a", "it's  we'll \t x"]
        # Made-up texts with the strings of special tokens.
        every += ["a <|endoftext|> b", "a  <|endoftext|>  b", "<|endoftext|><|startoftext|>x", "x<|endoftext|>\n\n y", "<|endoftext|", " <|ENDOFTEXT|> "]
        ids, ends = word_cache(tokenizer_json(name)).encode(every, 7)
        for t, part in zip(every, np.split(ids, ends[:-1])):
            assert "".join(split_words(t)) == t
            assert part.tolist() == [*plain.encode(t, add_special_tokens=False).ids, 7]


def test_word_encoder_gives_the_tokenizers_ids():
    from tokenizers import Tokenizer

    rng = random.Random(3)
    # Made-up words: letters beside apostrophes, digits, marks, other scripts and line breaks.
    words = ["".join(rng.choices("abZlst\u00e9\u00df\u017f\u043f\u03a9' ,.1\u00bd\n\t\u0301\u00aa_-", k=rng.randint(0, 12))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_str(tokenizer_json(name))
        assert word_encoder(plain, at_once=100)(words) == [e.ids for e in plain.encode_batch(words, add_special_tokens=False)]


def test_packing_is_whole_and_tight(docs, texts):
    cache = word_cache(tokenizer_json("byte_bpe_50k.json"))
    rows = pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=256).toPandas()
    for i, t in texts.items():
        ids, _ = cache.encode([t or ""], 0)
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own))) and own.length.sum() == len(ids) and (own.length[1:] == 256).all()
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1


def test_new_words_are_learned_once_without_garbage_collection():
    seen = []

    def lengths(words):
        assert not gc.isenabled()
        if "fails" in words and not seen:
            seen.append("failed")
            raise ValueError
        seen.extend(words)
        return [[len(word)] for word in words]

    cache = WordCache(lengths, str.split)
    with pytest.raises(ValueError):
        cache.encode(["one fails"])
    assert gc.isenabled()
    for _ in range(2):
        ids, ends = cache.encode(["three one", "", "fails one three"])
        assert ids.tolist() == [5, 3, 5, 3, 5] and ends.tolist() == [2, 2, 5]
    assert seen == ["failed", "one", "fails", "three"]


def test_place_opens_a_sequence_only_when_nothing_fits():
    sizes = np.array([7, 6, 4, 3, 3, 1])
    sequence, offset = place(sizes, 10)
    assert sequence.max() + 1 == 3 and (offset + sizes <= 10).all()


def test_token_files_round_trip(docs, texts, scratch):
    ids = encode_texts(docs, tokenizer_json("word_bpe_49k.json"), 2)
    write_token_files(ids, f"{scratch}/tokens")
    expected, found = by_id(ids), by_id(read_token_files(docs.sparkSession, f"{scratch}/tokens"))
    start = 0
    for i in sorted(texts):
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids"]) == (start, len(expected[i]["ids"]), expected[i]["ids"])
        start += len(expected[i]["ids"])


def test_codes_for_many_different_ids():
    ids = np.random.default_rng(8).permutation(200_000)
    lengths = code_lengths(np.ones(len(ids)), 18)
    code = Code(np.arange(len(ids)), lengths)
    ends = np.array([3, 3, 150_000, len(ids)])
    units, unit_ends, inside = code.encode(ids, ends)
    begins = np.concatenate([[0], ends[:-1]])
    assert (code.decode(units, np.concatenate([[0], unit_ends[:-1]]) * 16, ends - begins) == ids).all()


def test_a_very_frequent_text_is_split(spark):
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "4k",
                "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(f"spark.sql.{k}", None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(f"spark.sql.{k}", v)
        hot = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("the same text " * 9)).otherwise(
            F.concat(F.lit("text "), F.col("id") % 900)).alias("text")).repartition(8)
        rows = exact_groups(hot)
        assert rows.filter("group_size = 4000").count() == 4000
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(f"spark.sql.{k}") if v is None else spark.conf.set(f"spark.sql.{k}", v)


@pytest.mark.parametrize("counts,most", [([1, 1, 2, 4, 8, 16, 32], 4), ([5], 3), ([1] * 8, 3), ([1, 1, 1000], 2)])
def test_code_lengths_are_limited_and_complete(counts, most):
    bits = code_lengths(np.array(counts), most)
    assert bits.max() <= most and (len(counts) == 1 or sum(2.0 ** -bits) == 1)


def test_pieces_equal_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        content = f.read()
    library = SentencePieceProcessor(model_proto=content)
    found = by_id(piece_report(docs, PieceModel(content)))
    for i, t in texts.items():
        assert found[i]["ids"] == library.encode(t or "") and found[i]["restored"]


def test_languages(spark):
    # Invented sentences of four "languages" that differ in their common words.
    rng = random.Random(5)
    common = {"en": "the and of with that", "de": "der und von mit dass", "fr": "le et de avec que", "es": "el y con por los"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=30)), lang) for i, lang in enumerate(list(common) * 40)]
    rows += [(900, None, "en"), (901, "12 34 !", "en"), (902, "the and of", None)]
    found = by_id(identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:-3])
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == [UNKNOWN, UNKNOWN, "en"]
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert len({lang for langs in FAMILIES.values() for lang in langs}) == sum(map(len, FAMILIES.values()))


def test_rare_languages_are_learned(spark):
    # Invented sentences; one "language" has 12 of 2,012 texts.
    rng = random.Random(8)
    common = {"en": "the and of with that", "fi": "ja on se ei mutta"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=30)), lang) for i, lang in enumerate(["en"] * 2000 + ["fi"] * 12)]
    found = by_id(identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=100))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    rows = [(1, "the and of", None), (2, None, None), (3, "12 34 !", None), (4, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in identify_language(spark, docs, "").collect()} == {1, 4}
