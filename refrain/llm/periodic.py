"""Detection and removal of stretches of words that repeat themselves over and over.

A run is a stretch of words with a period of at most half its length that no neighbouring word extends.  Runs are
seeded where two suffixes share more words than lie between them.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.rolling import window_hashes, word_hashes


def shared_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of a word list in order, and the number of first words each shares with the next.

    Suffixes are ranked by their first word, then by two, four and so on, until all differ.
    """
    n, width = len(ids), 1
    levels = [np.append(np.unique(ids, return_inverse=True)[1], -1).astype(np.int32)]
    while levels[-1].max() < n - 1:
        later = np.full(n, -1, np.int64)
        later[: max(0, n - width)] = levels[-1][width:n]
        both = levels[-1][:-1].astype(np.int64) * (n + 1) + later + 1
        levels.append(np.append(np.unique(both, return_inverse=True)[1], -1).astype(np.int32))
        width *= 2
    order = np.argsort(levels[-1][:-1])
    one, other = order[:-1].copy(), order[1:].copy()
    for level in reversed(levels):
        same = (level[one] == level[other]) & (one < n) & (other < n)
        one[same] += width
        other[same] += width
        one, other = np.minimum(one, n), np.minimum(other, n)
        width //= 2
    return order, one - order[:-1]


def find_runs(ids: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, period, length)`` of every run of at least ``least`` words, by start and period.

    Neighbouring suffixes are united from the most shared words down, so that a class holds all places where
    the same words follow.  Its places are kept in order.  Two places that become neighbours when classes are united, and lie no
    further apart than the words they share, start a run with their distance as its smallest period.
    """
    order, shared = shared_words(ids)
    home = np.arange(len(ids)).tolist()
    places: dict[int, list[int]] = {}
    starts: dict[tuple[int, int], int] = {}

    def root(x: int) -> int:
        while home[x] != x:
            home[x] = x = home[home[x]]
        return x

    # Places that share fewer words than half a shortest run cannot start one.
    edges = np.flatnonzero(shared >= (least + 1) // 2)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    for same, x, y in zip(shared[edges].tolist(), order[edges].tolist(), order[edges + 1].tolist()):
        x, y = root(x), root(y)
        large, small = places.get(x) or [x], places.get(y) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        home[y] = x
        places.pop(y, None)
        places[x] = large
        at, before = 0, -1
        for i, place in enumerate(small):
            at = bisect(large, place, at)
            near = []
            if at and at - 1 != before:
                near.append((large[at - 1], place))
            if at < len(large) and (i + 1 == len(small) or small[i + 1] > large[at]):
                near.append((place, large[at]))
            for a, b in near:
                if b - a <= same:
                    run = b - a, b + same
                    starts[run] = min(starts.get(run, a), a)
            large.insert(at, place)
            before = at
    return sorted((start, period, end - start) for (period, end), start in starts.items() if end - start >= least)


def _document_runs(text: bytes, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    half = (least + 1) // 2
    if len(words) < max(2, least):
        return []
    windows = np.sort(window_hashes(word_hashes(text), half))
    if (windows[1:] != windows[:-1]).all():  # nothing that long occurs twice, as in most texts
        return []
    numbers: dict[bytes, int] = {}
    return find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), least)


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Words are separated by ASCII white space.  A run has at least ``least`` words and twice its smallest period.  A
    word goes if any run contains it after that run's first period.  The words that stay are joined by single blanks.
    A null text has no words.  Rows that share an id are separate documents.

    Returns one row per input row: ``id_col, text, runs`` (``start, period, length`` in words, by start and period).
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, text string, runs array<struct<start:long,period:long,length:long>>"
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                joined = b" ".join(words)
                runs = _document_runs(joined, words, least)
                if runs:
                    inside = np.zeros(len(words) + 1, np.int64)
                    start, period, length = np.array(runs).T
                    np.add.at(inside, start + period, 1)
                    np.add.at(inside, start + length, -1)
                    joined = b" ".join([words[i] for i in np.flatnonzero(np.cumsum(inside[:-1]) == 0)])
                texts.append(joined.decode())
                found.append([dict(zip(("start", "period", "length"), run)) for run in runs])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(found, run_type)],
                                             [id_col, "text", "runs"])

    return docs.select(id_col, F.col(text_col).cast("string").alias("text")).mapInArrow(collapse, schema)
