"""Source mixing, periodic runs and spelling variants against plain versions, on small rows made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from refrain.llm.mixing import choose_sizes, mix_sources, nearest_sum
from refrain.llm.periodic import collapse_runs, find_runs
from refrain.llm.queries import periodic_run_report, spelling_variants
from refrain.llm.spelling import choose_pivots, group_spellings, near_words

# Column names that clash with those the operators use inside; the values mean nothing.
SCHEMA = "doc_id long, text string, source string, size int, number int, runs int, word string, n int, slot int"


def table(spark, texts, sources=None):
    rows = [(i, t, s, 1, 2, 3, "x", 4, 5) for i, (t, s) in enumerate(zip(texts, sources or [None] * len(texts)))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_nearest_sum():
    rng = random.Random(1)
    for _ in range(300):
        sizes = rng.sample(range(1, 40), rng.randint(1, 5))
        counts, budget = [rng.randint(0, 3) for _ in sizes], rng.randint(0, 120)
        taken = nearest_sum(sizes, counts, budget)
        sums = {sum(n * s for n, s in zip(some, sizes)) for some in itertools.product(*(range(c + 1) for c in counts))}
        assert (0 <= taken).all() and (taken <= counts).all()
        assert int(taken @ np.array(sizes)) == min(sums, key=lambda s: (abs(s - budget), s))


def test_choice_has_the_sizes_of_its_source():
    sizes, counts = np.arange(0, 500), np.full(500, 400)
    budget = int(sizes @ counts) * 3 // 10 + 1
    taken = choose_sizes(sizes, counts, budget)
    assert taken @ sizes == budget and (abs(taken[20:] - 120) < 20).mean() > 0.95


def targets(sizes, weights, repeats):
    """Plain version: share by weight, freeze full sources, share their excess again."""
    left, free, found = sum(sizes), set(range(len(sizes))), {}
    while free:
        share = left / sum(weights[i] for i in free)
        full = {i for i in free if share * weights[i] > repeats * sizes[i]}
        if not full:
            return found | {i: share * weights[i] for i in free}
        found |= {i: repeats * sizes[i] for i in full}
        left, free = left - sum(found[i] for i in full), free - full
    return found


def test_mix_sources(spark):
    rng = random.Random(2)
    names = ["ä", "a", "b", "zz", "Z", None, "few", "void"]
    sources = rng.choices(names[:-2], weights=[1, 30, 9, 5, 5, 5], k=1500) + ["few"] * 2 + ["void"] * 3
    texts = ["w " * rng.choice([0, 1, 3, 3, 3, rng.randint(1, 200)]) for _ in sources[:-3]] + [None, "", " \n"]
    docs = table(spark, texts, sources)
    rows = mix_sources(docs).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found) == len(texts) and rows[0].__fields__[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    ordered = sorted(set(sources), key=lambda s: (s is None, s or ""))
    members = [[i for i, s in enumerate(sources) if s == name] for name in ordered]
    sizes = [sum(len((texts[i] or "").split()) for i in ids) for ids in members]
    expected = targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(ordered))], 3)
    for i, ids in enumerate(members):
        assert {found[j]["source_size"] for j in ids} == {sizes[i]}
        assert found[ids[0]]["target"] == pytest.approx(expected[i])
        assert abs(sum(found[j]["taken"] for j in ids) - expected[i]) <= 1
    assert all(r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3 for r in rows)
    again = {r["doc_id"]: r for r in mix_sources(docs.repartition(7)).collect()}
    assert again == found
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mix_sources(table(spark, [None, ""])).collect()] == [0, 0]


def plain_runs(words, least):
    found = set()
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            if start and start - 1 + period < len(words) and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if end - start >= max(least, 2 * period) and not smaller:
                found.add((start, period, end - start))
    return sorted(found)


def test_find_runs():
    rng = random.Random(3)
    for _ in range(600):
        n, least = rng.randint(2, 50), rng.choice([2, 5, 12])
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(n)]
        if rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randint(1, 8)
            words = [words[min(n - 1, i if i < start else start + (i - start) % period)] for i in range(n)]
        assert find_runs(np.array(words), least) == plain_runs(words, least)


def test_collapse_runs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijk", k=rng.randint(0, 40))) for _ in range(40)]
    texts += ["intro " + "one two three\n" * 7 + "end", "la " * 30000, "x\x1cy z " * 12, None, "", " ", "a", "a b\tc " * 4 + "a b q q q q q q q q q q q q"]
    found = {r["doc_id"]: r for r in collapse_runs(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 1, 30000)] if len(words) == 30000 else plain_runs(words, 12)
        gone = {j for start, period, length in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["text"] == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert found[40]["text"] == "intro one two three end"
    report = {r["doc_id"]: r for r in periodic_run_report(table(spark, texts)).collect()}
    last = report[len(texts) - 1]
    assert (last["n_runs"], last["start"], last["length"], last["period"], last["exponent_milli"]) == (2, 0, 14, 3, 4666)
    assert (report[43]["n_runs"], report[43]["start"], report[43]["exponent_milli"]) == (0, None, None)
    assert collapse_runs(table(spark, ["a"]).limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def test_choose_pivots_never_overlap():
    rng = np.random.default_rng(5)
    costs = np.where(rng.random((500, 9)) < 0.4, rng.integers(1, 99, (500, 9)), np.inf)
    costs = costs[[len(at) > 2 for at in map(np.flatnonzero, np.isfinite(costs))]]
    one, other = choose_pivots(costs)
    row = np.arange(len(costs))
    assert (other - one >= 2).all() and np.isfinite(costs[row, one] + costs[row, other]).all()


def test_group_spellings(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé", k=rng.randint(5, 8))) for _ in range(500)] + ["receive", "éclairs", "banana" * 2]
    counts = {}
    for w in words:
        slips = [w, w, w[:2] + w[3:], w[:-1], w + "s", "z" + w[1:], w[:3] + "q" + w[3:], w[::-1]]
        for slip, n in zip(slips, rng.choices([1, 2, 3, 30, 400], weights=[4, 4, 2, 1, 1], k=8)):
            counts[slip] = counts.get(slip, 0) + n
    counts["x" * 3000] = 2
    texts = [" ".join(w.title() if "é" not in w and i % 2 else w for i in range(n)) for w, n in counts.items()] + [None, "", "1 2, recéive!"]
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in kept}
    forms = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in forms.items() if kept[f] >= 10 * kept[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    docs = table(spark, texts)
    found = {tuple(r) for r in spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == {(w, forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert forms and any(root(w) != f for w, f in forms.items())
    assert group_spellings(docs.limit(0)).count() == 0


def test_no_vocabulary_is_sent_whole(spark):
    docs = table(spark, ["receive recieve receives"] * 12 + ["receivex receivex"])
    words = spark.createDataFrame([("receive", 12), ("receives", 12)], "word string, n long")
    for found in (near_words(words), group_spellings(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
