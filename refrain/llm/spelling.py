"""Grouping of rare words with the frequent word that they are a slip of the pen away from.

Words that differ by one letter are found by pivotal pairs of letters.  The pairs of a word are ordered from rare to
frequent; the first three form its prefix.  Two of these that don't overlap are its pivots.  An edit inside the word leaves one pivot whole:
the first with all letters before it, or the second with all letters after it.  The other word then has that pair in its own
prefix, or this word has one in the other's, at a place that follows from the change in length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.rolling import mix
from refrain.llm.staging import staged
from refrain.sources.tables import spread

#: ASCII letters, and the Latin-1 range from A with grave accent to y with diaeresis.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
N_LETTERS = 26 + 64


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2, text_col: str = "text") -> DataFrame:
    """``word, n``: words of at least ``shortest`` letters that occur ``least`` times; only A to Z are lower-cased."""
    found = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    runs = docs.select(F.explode(found).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    return runs.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _letter_pairs(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length in a batch: the rows with such words, their letters and their pairs of letters, as numbers."""
    words = words.to_pylist()
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        letters = codes[first[rows][:, None] + np.arange(size)]
        yield rows, letters, letters[:, :-1] * N_LETTERS + letters[:, 1:]


def pair_counts(words: DataFrame) -> np.ndarray:
    """How often each of the 8,100 possible pairs of letters occurs in the distinct words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_LETTERS**2, np.int64)
        for batch in batches:
            for _, _, pairs in _letter_pairs(batch.column(0)):
                total += np.bincount(pairs.ravel(), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    counts = np.zeros(N_LETTERS**2, np.int64)
    for pair, n in words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts


def choose_pivots(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the two pivots of every row, given what each pair of letters would cost; they don't overlap.

    Words are looked up by their letters up to the first pivot and from the second one on.  The more letters these are, the
    fewer words share them, so costs fall by four with every letter.  Dynamic programming over places: the cheapest first
    pivot up to each place, then the cheapest second one together with the best first one before it.
    """
    place = np.arange(costs.shape[1])
    first, second = costs * 0.25 ** place, costs * 0.25 ** place[::-1]
    best = np.minimum.accumulate(first, axis=1)
    end = (second[:, 2:] + best[:, :-2]).argmin(1) + 2
    return np.where(place <= end[:, None] - 2, first, np.inf).argmin(1), end


def _side_hashes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letters up to each place and from each place on, for words of one length."""
    power = np.cumprod(np.full(letters.shape[1], 0x9E3779B97F4A7C15, np.uint64))
    codes = letters.astype(np.uint64) + np.uint64(1)
    return np.cumsum(codes * power, axis=1), np.cumsum(codes[:, ::-1] * power, axis=1)[:, ::-1]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` (with ``n_a``, ``n_b``) of distinct words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has ``word, n`` with words of at least five letters.  Each pair comes once, with a before b in code-point order.  A pivot is
    looked up together with the letters on its whole side, the two letters at the far end and the length of the other word.
    """
    counts = pair_counts(words)
    order = np.empty(len(counts), np.int64)
    order[np.lexsort((np.arange(len(counts)), counts))] = np.arange(len(counts))
    fields = "key long, word string, n long"

    def keyed(pivots: bool):
        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, letters, pairs in _letter_pairs(batch.column(0)):
                    rank, size = order[pairs], letters.shape[1]
                    prefix = rank <= np.partition(rank, 2, axis=1)[:, 2:3]
                    head, tail = _side_hashes(letters)
                    row = np.arange(len(rows))
                    if pivots:
                        one, other = choose_pivots(np.where(prefix, counts[pairs], np.inf))
                        one_row = other_row = row
                        lengths = size - 1, size, size + 1
                    else:
                        one_row, one = np.nonzero(prefix)
                        other_row, other = one_row, one
                        lengths = size,
                    inner = np.concatenate([head[one_row, one + 1] ^ mix(tail[one_row, size - 2]), ~tail[other_row, other] ^ mix(head[other_row, 1])])
                    # An edit in the first or last two letters leaves nearly the whole word, which is looked up as such.
                    outer = np.concatenate([head[:, size - 3], head[:, size - 4], ~tail[:, 2], ~tail[:, 3]])
                    key = np.concatenate([*(mix(inner + np.uint64(n)) for n in lengths), outer])
                    at = pa.array(rows[np.concatenate([*(np.concatenate([one_row, other_row]) for _ in lengths), *[row] * 4])])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *(column.take(at) for column in batch.columns)],
                                                     ["key", "word", "n"])
        return make

    probe = words.select("word", "n").mapInArrow(keyed(True), fields)
    index = words.select("word", "n").mapInArrow(keyed(False), fields).toDF("key", "other", "m")
    # Spark takes the keys for as small as the words they are made from, and would send them all to every task.
    met = probe.join(index.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1)
    swap = F.col("word") > F.col("other")
    pick = lambda x, y: F.when(swap, F.col(x)).otherwise(F.col(y))
    return met.select(pick("other", "word").alias("a"), pick("word", "other").alias("b"),
                      pick("m", "n").alias("n_a"), pick("n", "m").alias("n_b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word ends when forms (``word, form``) are followed.

    Each step doubles the distance, so a chain of a million words would take twenty.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def group_spellings(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """The usual form of every word that looks like a misspelling of a much more frequent one.

    Words are runs of letters, of at least ``shortest`` letters and ``least`` occurrences.  The form of a word is its most
    frequent near word, the first in code-point order on ties, where that is ``ratio`` times as frequent as the word; otherwise null.  The
    root is reached by following forms.  Null and empty texts have no words.

    Returns one row per word: ``word, form, root, n, n_near`` (words at one edit) and ``form_n``.
    """
    words = spread(staged(word_counts(docs, shortest, least, text_col), "words"))
    pairs = staged(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("n_a").alias("n"), F.col("b").alias("other"), F.col("n_b").alias("m")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("n_b").alias("n"), F.col("a").alias("other"), F.col("n_a").alias("m")))
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), F.col("other").alias("form"))).alias("best"))
    usual = -F.col("best.m") >= ratio * F.col("n")
    best = staged(best.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                              F.when(usual, -F.col("best.m")).alias("form_n")), "forms")
    roots = last_forms(best.where("form IS NOT NULL"))
    # These tables grow with the vocabulary and are much larger in memory than as files, so none is sent whole.
    return words.join(best.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
