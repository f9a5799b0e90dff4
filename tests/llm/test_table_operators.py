"""Operators on links, vectors and dialogues, on small rows made up for the tests."""

import random

import numpy as np

from refrain.llm.dialogues import perspectives
from refrain.llm.links import components
from refrain.llm.vectors import block_pairs, near_vectors


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    group = {x: x for link in links for x in link if x is not None and link[0] != link[1] and None not in link}
    for _ in group:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(group) and {r["node"]: r["component"] for r in found} == group
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    far = rng.normal(size=(300, 16))
    near = np.repeat(far[:20], 6, axis=0) + rng.normal(scale=0.05, size=(120, 16))
    rows = [*far.tolist(), *near.tolist(), far[0].tolist(), far[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(table, leaf_rows=60).collect()}
    good = np.array(rows[:-4])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    linked = good @ good.T >= 0.95
    group = np.arange(len(good))
    for _ in range(10):
        group = np.where(linked, group, len(good)).min(1)
    n_links = np.array([found[i]["n_links"] for i in range(len(good))])
    assert len(found) == len(rows) and (n_links <= linked.sum(1) - 1).all()
    assert n_links.sum() >= 0.98 * (linked.sum() - len(good))
    assert np.mean([found[i]["component_id"] == group[i] for i in range(len(good))]) >= 0.98
    for i in range(len(good), len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert near_vectors(table.limit(0)).count() == 0


def test_a_tight_group_of_vectors_is_compared_in_blocks(spark):
    placed = spark.createDataFrame([(i, [5, 9] if i < 20 else [5]) for i in range(300)], "node long, leaves array<long>")
    groups = {}
    for r in block_pairs(placed, 40).collect():
        groups.setdefault((r["leaf"], r["one"], r["other"]), []).append((r["node"], r["own"]))
    met = [(leaf, a, b) for (leaf, one, other), rows in groups.items() for a, x in rows for b, y in rows
           if a < b and {x, y} == {one, other}]
    assert len(met) == len(set(met)) == 300 * 299 // 2 + 20 * 19 // 2
    assert max(map(len, groups.values())) < 150

    rng = np.random.default_rng(5)
    rows = rng.normal(size=16) + rng.normal(scale=0.17, size=(300, 16))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(300)
    for _ in range(300):
        group = np.where(linked, group, 300).min(1)
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table, block_rows=40).collect()}
    assert found == {i: (linked[i].sum() - 1, group[i]) for i in range(300)}


def test_perspectives(spark):
    # An invented dialogue of three people, with a repeated row, a null text and a text that looks like a turn.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|assistant|> no"), (1, 2, "bob", "<|assistant|> no"),
             (1, 3, "ann", None), (1, 4, "cy", "Bye"), (2, 0, "system", "alone")]
    found = {r["speaker"]: r for r in perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {"ann", "bob", "cy"}
    ann = found["ann"]
    assert ann["text"] == ("<|system|>\nBe brief.\n<|assistant|>\nHi\n<|user:bob|>\n<\\|assistant|> no\n<|assistant|>\n\n"
                           "<|user:cy|>\nBye\n")
    assert [ann["text"][s["start"]: s["end"]] for s in ann["loss_spans"]] == ["Hi\n", "\n"]
    assert ann["n_turns"] == 5 and found["cy"]["text"].endswith("<|assistant|>\nBye\n")


def test_long_dialogues_are_cut_into_parts(spark):
    turns = [(1, i, "ab"[i % 2], str(i)) for i in range(25)]
    rows = perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), turns_per_part=10).collect()
    whole = "".join(r["text"] for r in sorted(rows, key=lambda r: r["part"]) if r["speaker"] == "a")
    assert len(rows) == 6 and [s for s in whole.split("\n") if s.isdigit()] == [str(i) for i in range(25)]
