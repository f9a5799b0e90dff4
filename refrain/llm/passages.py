"""Removal of passages that occur earlier in the corpus.

The word windows of all texts are the edges of a De Bruijn graph.  Windows in a row that share
their smallest inner k-mer, the anchor, form a path.  Where all occurrences of an anchor have the same path,
the path does not branch and is handled as one edge; where they differ, every window is its own
edge.  An edge's earliest coordinates are its source; every other occurrence is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.bitmaps import key_bitmap, may_contain
from refrain.llm.rolling import mix, span_hashes, window_hashes, word_hashes
from refrain.llm.staging import staged

ANCHOR_WORDS = 6


def _paths(text: str, window: int) -> tuple[np.ndarray, ...] | None:
    """Word hashes and the paths of a text: anchor, first window, number of windows."""
    words = word_hashes(b" ".join(text.encode().split()))
    if len(words) < window:
        return None
    inner = window_hashes(words, min(ANCHOR_WORDS, window))
    width = window - min(ANCHOR_WORDS, window) + 1
    least = np.lib.stride_tricks.sliding_window_view(inner, width).argmin(1) + np.arange(len(words) - window + 1)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return words, inner[least[first]], first, np.diff(first, append=len(least))


def repeated_spans(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges of every document that lie in a window which also starts earlier.

    Earlier means a smaller id, or the same document and a smaller start.  Every such span has an
    earlier source with the same words, compared by 96 bits of two independent hashes.
    Returns ``id_col, spans`` (arrays of ``first`` and ``after``) for documents with such words.
    """
    texts = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
    id_type = docs.schema[id_col].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for text in batch.column(1):
                if found := _paths(text.as_py(), window):
                    words, anchor, first, n = found
                    yield anchor.view(np.int64), span_hashes(words, first, n + window - 1).view(np.int64)

    seen = staged(
        texts.mapInArrow(_merged(anchors, ["anchor", "path"]), "anchor long, path long").groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
        .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("branches")), "anchors")
    straight = key_bitmap(seen.where("not branches"), "anchor")
    branching = key_bitmap(seen.where("branches"), "anchor")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                if not (found := _paths(text.as_py(), window)):
                    continue
                words, anchor, first, n = found
                split = may_contain(branching, anchor)
                whole = may_contain(straight, anchor) & ~split
                count = n[split]
                single = np.repeat(first[split] - np.cumsum(count) + count, count) + np.arange(count.sum())
                start = np.concatenate([first[whole], single])
                if not len(start):
                    continue
                size = np.concatenate([n[whole], np.ones(len(single), np.int64)]) + window - 1
                yield (span_hashes(words, start, size).view(np.int64),
                       span_hashes(mix(words), start, size).astype(np.uint32).view(np.int32),
                       np.full(len(start), batch.column(0)[row].as_py()), start.astype(np.int32), size.astype(np.int32))

    found = staged(texts.mapInArrow(
        _merged(edges, ["edge", "check", id_col, "first", "size"]), f"edge long, check int, {id_col} {id_type}, first int, size int"), "edges")
    place = F.struct(id_col, "first")
    # Written first, so that the join may split an edge that very many documents share.
    source = staged(found.groupBy("edge", "check").agg(F.min(place).alias("source"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "sources")
    later = found.join(source, ["edge", "check"]).where(place > F.col("source"))
    return later.groupBy(id_col).agg(F.sort_array(F.collect_list(
        F.struct("first", (F.col("first") + F.col("size")).alias("after")))).alias("spans"))


def _merged(rows, names: list[str], least: int = 50_000):
    """Join the few rows that a function yields per text into batches worth sending."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in rows(batches):
            held.append(part)
            n += len(part[0])
            if n >= least:
                yield joined(held)
                held, n = [], 0
        if held:
            yield joined(held)

    def joined(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names)

    return run


_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the words of some ranges, its number of words, and of words removed."""
    blank = _BLANK[np.frombuffer(text, np.uint8)]
    start = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(text) else np.zeros(0, np.int64)
    n = len(start)
    if not spans:
        return text, n, 0
    ends = np.append(start, len(text)).tolist()
    kept, at, removed = [text[: ends[0]]], 0, 0
    for first, after in spans:
        if after <= at:
            continue
        first = max(first, at)
        kept.append(text[ends[at]: ends[first]])
        removed += after - first
        at = after
    kept.append(text[ends[at]:])
    return b"".join(kept), n, removed


def without_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """Every text without the words that `repeated_spans` finds; the rest keeps its white space.

    Words are runs of characters other than ASCII white space.  A null text has no words and stays
    null; texts shorter than ``window`` words stay as they are.  Rows that share an id count as one
    place, so their copies are not removed from each other.

    Returns ``id_col``, the columns named by ``carry`` unchanged, and ``text, n_words, n_removed,
    kept_sha256`` (of the kept words joined by blanks).
    """
    first = [id_col, *(carry or [])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(*batch.columns[-2:]):
                text = text.as_py()
                kept, n, removed = cut_words((text or "").encode(), [(s["first"], s["after"]) for s in spans.as_py() or []])
                digest = hashlib.sha256(b" ".join(kept.split())).hexdigest()
                rows.append((None if text is None else kept.decode(), n, removed, digest))
            text, n, removed, digest = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(text, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(digest, pa.string())], [*first, "text", "n_words", "n_removed", "kept_sha256"])

    spans = repeated_spans(docs, window, id_col, text_col)
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in first)
    return docs.select(*first, F.col(text_col).alias("text")).join(spans, id_col, "left").select(
        *first, "text", "spans").mapInArrow(cut, f"{types}, text string, n_words long, n_removed long, kept_sha256 string")
