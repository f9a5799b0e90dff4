"""Jobs over the sf0.01 tables checked against plain-Python versions and their stated laws."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from refrain.functions.text import GENRES
from refrain.plans import corpus, numeric, quality, text
from refrain.streaming import requests
from tests import plain_text as P


@pytest.fixture(scope="module")
def d(sf001):
    return sf001


@pytest.fixture(scope="module")
def raw(spark, d):
    return spark.read.parquet(os.path.join(d, "song_lyrics.parquet")).collect()


@pytest.fixture(scope="module")
def kept(raw):
    out = []
    for r in raw:
        g = None if r["genre"] is None else r["genre"].strip(" ").lower()
        if r["lyrics"] is not None and g is not None and P.re.search("[A-Za-z0-9_]", r["lyrics"]) and g in GENRES:
            out.append((r["song_id"], r["lyrics"], g))
    return out


@pytest.fixture(scope="module")
def prep(spark, d):
    return corpus.prepare_training_corpus(spark, d).collect()


def test_prepared_corpus(prep, kept):
    assert Counter((r["song_id"], r["lyrics"], r["genre"]) for r in prep) == Counter(kept)
    assert len({r["row_id"] for r in prep}) == len(prep)
    n = len(prep)
    share = sum(r["split"] == "train" for r in prep) / n
    assert abs(share - 0.8) <= max(0.02, 3 / math.sqrt(n))
    counts = Counter(g for _, _, g in kept)
    order = sorted(counts, key=lambda g: (-counts[g], g))
    assert all(r["label"] == float(order.index(r["genre"])) for r in prep)


def test_prepared_ids_are_stable(spark, d, prep):
    again = {r["row_id"]: r["song_id"] for r in corpus.prepare_training_corpus(spark, d).collect()}
    assert again == {r["row_id"]: r["song_id"] for r in prep}
    ids = corpus.assign_song_ids(spark, d).collect()
    assert all(again.get(r["row_id"], r["song_id"]) == r["song_id"] for r in ids)


def test_split_stats(spark, d, prep):
    rows = {r["split"]: r for r in corpus.corpus_split_stats(spark, d).collect()}
    assert rows["all"]["n_rows"] == len(prep) == rows["train"]["n_rows"] + rows["test"]["n_rows"]
    labels = {r["label"]: r["genre"] for r in prep}
    assert rows["all"]["labels"] == [labels[k] for k in sorted(labels)]
    recomputed = {r["split"]: (r["n_rows"], r["labels"]) for r in corpus.split_statistics(corpus.prepared(spark, d)).collect()}
    assert recomputed == {k: (v["n_rows"], v["labels"]) for k, v in rows.items()}


def test_text_hash_split(spark, d):
    rows = corpus.split_by_text_hash_job(spark, d).collect()
    sides = defaultdict(set)
    for r in rows:
        sides[r["lyrics"]].add(r["side"])
    assert all(len(s) == 1 for s in sides.values())
    share = sum("train" in s for s in sides.values()) / len(sides)
    assert abs(share - 0.8) <= max(0.03, 3 / math.sqrt(len(sides)))


def test_cv_folds(spark, d, prep):
    folds = corpus.assign_cv_folds(spark, d).collect()
    train = {r["row_id"] for r in prep if r["split"] == "train"}
    assert {r["row_id"] for r in folds} == train
    m = len(train)
    for k, c in Counter(r["fold"] for r in folds).items():
        assert k in (0, 1, 2) and abs(c - m / 3) <= max(3, 3 * math.sqrt(m))


def test_track_split(spark, d):
    rows = numeric.split_train_test(spark, d).collect()
    assert len(rows) == len({r["track_id"] for r in rows}) == spark.read.parquet(os.path.join(d, "track_features.parquet")).count()
    share = sum(r["side"] == "train" for r in rows) / len(rows)
    assert abs(share - 0.7) <= max(0.02, 3 / math.sqrt(len(rows)))


def test_text_to_verses_matches_plain_python(spark, d, prep):
    got = {r["row_id"]: (r["verse_id"], r["label"], r["verse"]) for r in text.text_to_verses(spark, d).collect()}
    for r in prep:
        v = P.verse(r["lyrics"])
        if v:
            assert got[r["row_id"]] == (1, r["label"], v)
        else:
            assert r["row_id"] not in got


def test_empty_token_report(spark, d, prep):
    got = {r["row_id"]: (r["n_tokens"], r["n_empty"], r["vanishes"]) for r in text.empty_token_report_job(spark, d).collect()}
    expected = {}
    for r in prep:
        t = P.tokens(P.clean(r["lyrics"]))
        w = P.words(r["lyrics"])
        n_empty = sum(x == "" for x in w)
        if n_empty or not w:
            expected[r["row_id"]] = (len(t), n_empty, not w)
    assert got == expected


def test_word_statistics(spark, d, prep):
    per_genre = defaultdict(list)
    for r in prep:
        v = P.verse(r["lyrics"])
        if v:
            per_genre[r["genre"]].append(v)
    vocab = {r["genre"]: r for r in text.approx_vocabulary_size(spark, d).collect()}
    quant = {r["genre"]: r for r in text.approx_verse_length_quantiles(spark, d).collect()}
    top = defaultdict(list)
    for r in text.top_words_per_genre(spark, d).collect():
        top[r["genre"]].append((r["rank"], r["stem"], r["n"]))
    for g, verses in per_genre.items():
        stems = Counter(w for v in verses for w in v if w != "")
        assert vocab[g]["n_words"] == sum(stems.values())
        assert abs(vocab[g]["approx_distinct"] - len(stems)) <= 0.05 * len(stems)
        lengths = sorted(len(v) for v in verses)
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == quant[g][col]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
        expected = sorted(stems.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert sorted(top[g]) == [(i + 1, s, c) for i, (s, c) in enumerate(expected)]


def test_stem_words_counts(spark, d, raw):
    got = {r["word"]: (r["stem"], r["n"]) for r in text.stem_words_job(spark, d).collect()}
    counts = Counter(w for r in raw if r["lyrics"] is not None for w in P.words(r["lyrics"]))
    assert got == {w: (P.stem(w), n) for w, n in counts.items()}


def test_split_lines(spark, d, prep):
    got = defaultdict(dict)
    for r in text.split_lyrics_into_lines(spark, d).collect():
        got[r["row_id"]][r["line_no"]] = r["line"]
    for r in prep:
        expected = P.lines(r["lyrics"])
        assert [got[r["row_id"]][k] for k in range(1, len(expected) + 1)] == expected
        assert len(got[r["row_id"]]) == len(expected)


def _feed_rows(spark, d):
    return [tuple(r) for r in spark.read.parquet(os.path.join(d, "lyric_lines.parquet")).collect()]


def test_regression_on_own_split(spark, d):
    from tests.test_numeric import _exact_elastic_net

    out = numeric.train_regression_model(spark, d).first()
    flagged = numeric.flagged_tracks(spark, d).filter("problem is null")
    sides = {r["track_id"]: r["side"] for r in numeric.split_train_test(spark, d).collect()}
    rows = [r for r in flagged.collect() if sides[r["track_id"]] == "train"]
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    b, w = _exact_elastic_net(x, y)
    assert out["intercept"] == pytest.approx(b, rel=1e-3)
    for got, exp in zip(out["coefficients"], w):
        assert (abs(got) < 1e-6) if abs(exp) < 1e-9 else got == pytest.approx(exp, rel=1e-3)
    assert out["n_train"] == len(rows)
    preds = numeric.predict_elastic_net(spark, d).collect()
    assert sum(r["is_preview"] for r in preds) == 1
    assert [r for r in preds if r["is_preview"]][0]["track_id"] == min(r["track_id"] for r in preds)


def test_quality_reports(spark, d, prep):
    leak = {r["genre"]: r for r in quality.test_text_leakage(spark, d).collect()}
    train_texts = {r["lyrics"] for r in prep if r["split"] == "train"}
    for g in {r["genre"] for r in prep if r["split"] == "test"}:
        tests = [r for r in prep if r["split"] == "test" and r["genre"] == g]
        assert leak[g]["n_test"] == len(tests)
        assert leak[g]["n_leaked"] == sum(r["lyrics"] in train_texts for r in tests)


def test_centre_assignment_and_profile(spark, d):
    tracks = {r["track_id"]: r for r in numeric.flagged_tracks(spark, d).collect()}
    clusters = {r["track_id"]: r for r in numeric.cluster_tracks(spark, d).collect()}
    centres = {r["cluster"]: np.array(r["centre"]) for r in clusters.values()}
    assigned = {r["track_id"]: r for r in numeric.assign_tracks_to_centres(spark, d).collect()}
    usable = {t for t, r in tracks.items() if r["problem"] in (None, "null_label")}
    assert set(assigned) == usable
    model_centres = numeric.ensure_kmeans(spark, d).clusterCenters()
    for t, r in assigned.items():
        dists = [float(np.linalg.norm(np.array(tracks[t]["features"]) - c)) for c in model_centres]
        assert r["cluster"] == int(np.argmin(dists))
        assert r["distance"] == pytest.approx(min(dists), rel=1e-9, abs=1e-9)
    profile = {r["cluster"]: r for r in numeric.cluster_label_profile(spark, d).collect()}
    for k in centres:
        members = [tracks[t]["label"] for t, r in assigned.items() if r["cluster"] == k]
        finite = [y for y in members if y is not None and math.isfinite(y)]
        assert profile[k]["n_tracks"] == len(members) and profile[k]["n_labelled"] == len(finite)
        assert profile[k]["avg_label"] == pytest.approx(sum(finite) / len(finite))
        assert (profile[k]["min_label"], profile[k]["max_label"]) == (min(finite), max(finite))


def test_elastic_net_predictions_follow_terms(spark, d):
    terms = {r["term"]: r["value"] for r in numeric.fit_elastic_net_job(spark, d).collect()}
    tracks = {r["track_id"]: r for r in numeric.flagged_tracks(spark, d).collect()}
    for r in numeric.predict_elastic_net(spark, d).collect():
        x = tracks[r["track_id"]]["features"]
        expected = terms["intercept"] + sum(terms[f"f{j}"] * x[j] for j in range(8))
        assert r["prediction"] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_prediction_drift_shares(spark, d, prep):
    rows = requests.predicted_genre_drift(spark, d).collect()
    by_day = defaultdict(float)
    for r in rows:
        by_day[r["day"]] += r["day_share"]
    assert all(abs(v - 1.0) < 1e-9 for v in by_day.values())
    train = Counter(r["genre"] for r in prep if r["split"] == "train")
    total = sum(train.values())
    for r in rows:
        assert r["train_share"] == pytest.approx(train.get(r["predicted_genre"], 0) / total)
    counted = sum(r["n"] for r in rows)
    scored = sum(1 for r in requests.score_requests_stream(spark, d).collect() if r["predicted_genre"] is not None)
    assert counted == scored
