"""Skip-gram word vectors and verse embeddings."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refrain.llm.staging import discard, fresh_folder
from refrain.sources.tables import write_table

# Spark ML Word2Vec defaults kept as the library's: window 5, one pass, step 0.025, verses cut
# into pieces of 1,000 words; every word is kept (minimum count 1) and the seed is fixed.
WORD2VEC_DEFAULTS = dict(minCount=1, windowSize=5, maxIter=1, stepSize=0.025, maxSentenceLength=1000, seed=42)


def word2vec(vector_size: int = 100, input_col: str = "verse", output_col: str = "features",
             num_partitions: int = 1, **overrides) -> Word2Vec:
    """An unfitted Word2Vec stage with the library defaults.

    ``num_partitions`` trains on several partitions at once; results then differ from a
    one-partition fit, so keep it fixed between runs that must agree.
    """
    params = dict(WORD2VEC_DEFAULTS, **overrides)
    return Word2Vec(vectorSize=vector_size, inputCol=input_col, outputCol=output_col,
                    numPartitions=num_partitions, **params)


def _start_vectors(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Small start vectors that depend only on the word and the seed."""
    own = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    state = (own << np.uint64(20) ^ np.uint64(seed))[:, None] + np.arange(size, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return ((state >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24) - np.float32(0.5)) / np.float32(size)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


class _Steps:
    """Adds steps to rows of a table; the steps of a row that occurs n times are summed and divided by the root of n.

    The root keeps the steps of frequent words small.  Sums are formed pair by pair among sorted rows.  Which steps meet depends
    on the rows alone, so it is found once for all tables that share them.
    """

    def __init__(self, rows: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        self.found, times = np.unique(rows, return_counts=True)
        first = np.cumsum(times) - times
        place, left = np.arange(len(rows)) - np.repeat(first, times), np.repeat(first + times, times) - np.arange(len(rows))
        self.sums, self.roots, self.pairs = order[first], np.sqrt(times)[:, None].astype(np.float32), []
        at, apart = np.arange(len(rows)), 1
        while apart < times.max():
            at = at[place[at] % (2 * apart) == 0]
            met = at[left[at] > apart]
            self.pairs.append((order[met], order[met + apart]))
            apart *= 2

    def add(self, table: np.ndarray, steps: np.ndarray) -> None:
        for one, other in self.pairs:
            steps[one] = steps.take(one, 0) + steps.take(other, 0)
        table[self.found] += steps.take(self.sums, 0) / self.roots


def skip_gram(verses: list[np.ndarray], sizes: Sequence[int], seed: int, window: int = 5, step: float = 0.025, negative: int = 5,
              piece: int = 1000, run: int = 16, batch: int = 256, shared: int = 32) -> tuple[np.ndarray, list[np.ndarray]]:
    """One pass of skip-gram with negative sampling over word lists: distinct words, and their vectors of every size.

    The text is cut into runs of ``run`` words, taken in random order, ``batch`` at a time.  A run is compared with itself and the
    ``window`` words on each side by one matrix product, of which the pairs in reach count.  Sizes are learned apart, from the same pairs.
    """
    codes, words = pd.factorize(np.concatenate(verses), sort=True)
    lengths = np.fromiter(map(len, verses), np.int64, len(verses))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    tables = [(_start_vectors(words, size, seed), np.zeros((len(words), size), np.float32)) for size in sizes]
    rng = np.random.default_rng(seed)
    runs = -(-len(codes) // run)

    def padded(values: np.ndarray, fill: int) -> np.ndarray:
        return np.pad(values, (window, runs * run - len(codes) + window), constant_values=fill)

    reach = padded(rng.integers(1, window + 1, len(codes)), 0)
    ids, part = padded(codes, 0), padded(np.cumsum(place % piece == 0), -1)
    distance = np.abs(np.arange(run)[:, None] + window - np.arange(run + 2 * window))
    odds = np.cumsum(np.bincount(codes) ** 0.75)
    order = rng.permutation(runs) * run
    for i in range(0, runs, batch):
        centre = order[i: i + batch, None] + np.arange(window, window + run)
        near = order[i: i + batch, None] + np.arange(run + 2 * window)
        pairs = (distance > 0) & (distance <= reach[centre][:, :, None]) & (part[centre][:, :, None] == part[near][:, None])
        # The batch shares its random words, so they too cost one matrix product.
        other = np.unique(np.searchsorted(odds, rng.random(shared) * odds[-1]).clip(max=len(words) - 1))
        times, weights = pairs.sum(2, dtype=np.float32).reshape(-1, 1), np.float32(step) * pairs
        away, root = np.float32(-step * negative / len(other)) * times, np.float32(max(1, times.sum() * negative / len(other)) ** 0.5)
        centre, near = ids[centre], ids[near]
        to_vectors, to_context = _Steps(centre.ravel()), _Steps(near.ravel())
        for vectors, context in tables:
            size = vectors.shape[1]
            v, c, far = vectors.take(centre, 0), context.take(near, 0), context.take(other, 0)
            flat = v.reshape(-1, size)
            pull, push = weights * (1 - _sigmoid(v @ c.transpose(0, 2, 1))), away * _sigmoid(flat @ far.T)
            to_vectors.add(vectors, (pull @ c).reshape(-1, size) + push @ far)
            to_context.add(context, (pull.transpose(0, 2, 1) @ v).reshape(-1, size))
            context[other] += push.T @ flat / root
    return words, [vectors for vectors, _ in tables]


_UNIT = 1 << 30
#: Words of text that one shard learns from.
WORDS_PER_SHARD = 400_000
#: Tasks of each core that learn from shards, at most.
TASKS_PER_CORE = 4
#: Rows of vectors that a task holds before it adds them up.
HELD_ROWS = 40_000


def _add_up(keys: Sequence[str], whole: bool, held_rows: int = HELD_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: one row for each key of a partition, with the sums of its other columns, which are whole numbers or lists of them.

    Unless the rows must be ``whole``, a key may come again where a partition has very many, so that few are held.
    """

    def added(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        codes = np.zeros(len(table), np.int64)
        for key in keys:
            own, names = pd.factorize(table[key].to_pandas(), use_na_sentinel=False)
            codes = pd.factorize(codes * len(names) + own)[0]
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        columns = []
        for name in table.column_names:
            column = table[name].combine_chunks()
            if name in keys:
                columns.append(column.take(pa.array(order[starts])))
            elif pa.types.is_list(column.type):
                sums = np.add.reduceat(column.flatten().to_numpy().reshape(len(table), -1)[order], starts, axis=0)
                offsets = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
                columns.append(pa.ListArray.from_arrays(offsets, sums.ravel(), type=column.type))
            else:
                columns.append(pa.array(np.add.reduceat(column.to_numpy()[order], starts), column.type))
        return pa.RecordBatch.from_arrays(columns, schema=table.schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, most = [], 0, held_rows
        for batch in batches:
            if len(batch):
                held.append(batch)
                n += len(batch)
            if n > most:
                held = [added(held)]
                n = len(held[0])
                if n > held_rows // 2 and not whole:
                    yield held.pop()
                    n = 0
                most = max(held_rows, 2 * n)
        if held:
            yield added(held)

    return add


def learn_parts(verses: DataFrame, vector_sizes: int | Sequence[int] = 100, part: str | None = None, rows_per_shard: int | None = None,
                seed: int = 42) -> DataFrame:
    """Skip-gram vectors learned from each part of ``row_id, verse_id, verse`` alone: ``part, word, shards``, and ``total_<size>`` per vector size.

    Words hold no spaces.  ``part`` is a column of ``verses``; without it all rows are one part.  The rows of a part are dealt to shards by a hash of their id, of
    about ``rows_per_shard`` rows or else `WORDS_PER_SHARD` words.  Shards train on their own from the same start vectors, and for all
    sizes in turn, so the text is dealt out once.  ``total_<size>`` sums a word's vectors over its shards, in whole multiples of 2**-30, whose sum does not depend on their
    order, so every run gives the same vectors.  `mean_vectors` turns any choice of parts into word vectors.
    """
    sizes = [vector_sizes] if isinstance(vector_sizes, int) else sorted(set(vector_sizes))
    fields = [f"total_{size}" for size in sizes]

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.asarray(v.split(" "), object) for v in rows.sort_values(["row_id", "verse_id"])["verse"]]
        if not lists:
            return pd.DataFrame({name: [] for name in ("part", "word", "shards", *fields)})
        words, found = skip_gram(lists, sizes, seed)
        return pd.DataFrame({"part": rows["part"].iloc[0], "word": words, "shards": 1} | {
            name: list(np.rint(vectors.astype(np.float64) * _UNIT).astype(np.int64)) for name, vectors in zip(fields, found)})

    rows = verses.select("row_id", "verse_id", "verse", (F.col(part) if part else F.lit(0)).alias("part"))
    # One text takes less room in a shuffle than a list.
    dealt = rows.filter(F.size("verse") > 0).withColumn("verse", F.array_join("verse", " "))
    shards = F.count("*") / rows_per_shard if rows_per_shard else F.sum(F.size("verse")) / WORDS_PER_SHARD
    counted = rows.groupBy("part").agg(F.greatest(F.ceil(shards), F.lit(1)).alias("shards"))
    found = counted.collect()  # one row per part
    total = sum(row["shards"] for row in found)
    firsts = accumulate((row["shards"] for row in found), initial=0)
    counts = verses.sparkSession.createDataFrame([(*row, first) for row, first in zip(found, firsts)], StructType([*counted.schema, StructField("first", LongType())]))
    # Shards are small tables but long work, so each may have a task of its own.  Where there are many, a task takes neighbouring shards, nearly always of
    # one part, and adds up their vectors before they are shuffled: tasks get equal work, and what is shuffled does not grow with the text.
    tasks = max(1, min(total, TASKS_PER_CORE * verses.sparkSession.sparkContext.defaultParallelism))
    schema = ", ".join([f"part {rows.schema['part'].dataType.simpleString()}, word string, shards long", *(f"{name} array<long>" for name in fields)])
    learned = (dealt.join(F.broadcast(counts), "part")
               .withColumn("shard", F.pmod(F.xxhash64("row_id", F.lit(seed)), "shards"))
               .withColumn("task", F.floor((F.col("first") + F.col("shard")) * tasks / max(1, total)).cast("int")).drop("shards", "first")
               .repartitionById(tasks, "task").groupBy("task", "part", "shard").applyInPandas(train, schema))
    keys = ("part", "word")
    return learned.mapInArrow(_add_up(keys, False), schema).repartition(*keys).mapInArrow(_add_up(keys, True), schema)


def mean_vectors(parts: DataFrame, vector_size: int) -> DataFrame:
    """``word, vector``: the mean of each word's vectors over the shards of the given rows of `learn_parts`."""
    rows = parts.select("word", "shards", F.col(f"total_{vector_size}").alias("total"))
    sums = rows.repartition("word").mapInArrow(_add_up(["word"], True), "word string, shards long, total array<long>")
    return sums.select("word", F.transform("total", lambda x: x / F.col("shards") / _UNIT).alias("vector"))


def learn_vectors(verses: DataFrame, vector_size: int = 100, rows_per_shard: int | None = None, seed: int = 42) -> DataFrame:
    """Skip-gram vectors of every word in ``row_id, verse_id, verse``: ``word, vector`` (see `learn_parts`).

    The vocabulary stays a distributed table.
    """
    return mean_vectors(learn_parts(verses, vector_size, None, rows_per_shard, seed), vector_size)


def vector_model(vectors: DataFrame, stage: Word2Vec) -> Word2VecModel:
    """The model that ``stage`` would fit, with the given ``word, vector`` instead.

    It is read from a folder in the form in which Spark ML saves such models.
    """
    spark = vectors.sparkSession
    path = fresh_folder(spark, "vector-model")
    stage.copy({stage.minCount: 1}).fit(spark.createDataFrame([(["a"],)], f"{stage.getInputCol()} array<string>")).save(path)
    write_table(vectors.select("word", F.col("vector").cast("array<float>").alias("vector")), f"{path}/data")
    model = Word2VecModel.load(path)
    discard(spark, path)
    return model


#: Vocabularies up to this size are sent to every task.
BROADCAST_BYTES = 64 << 20


def average_vectors(verses: DataFrame, vectors: DataFrame, vector_size: int, carry: Sequence[str] = (),
                    broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``row_id, verse_id, *carry, features``: the mean vector of each verse's words.

    Words without a vector add zero but count in the divisor.  A vocabulary of at most ``broadcast_bytes`` is sent to the
    tasks, which then embed each verse where it is.  A larger one is joined with the counted words of each verse.
    """
    keys = ["row_id", "verse_id", *carry]
    if vectors.count() * vector_size * 8 <= broadcast_bytes:
        return verses.select(*keys, _embedding(vectors, vector_size)("verse").alias("features"))
    words = (verses.select(*keys, F.size("verse").alias("length"), F.explode_outer("verse").alias("word"))
             .groupBy(*keys, "length", "word").agg(F.count(F.lit(1)).alias("times")))
    known = words.join(vectors, "word", "left")
    sums = known.groupBy(*keys, "length").agg(
        *(F.sum(F.col("times") * F.get("vector", F.lit(i))).alias(f"_{i}") for i in range(vector_size)))
    return sums.select(*keys, F.array(
        *(F.coalesce(F.try_divide(f"_{i}", "length"), F.lit(0.0)) for i in range(vector_size))).alias("features"))


def _embedding(vectors: DataFrame, size: int):
    """A column function from word lists to mean vectors, over a small vocabulary sent to the tasks."""
    rows = vectors.collect()
    table = np.zeros((len(rows) + 1, size))  # the last row is for words without a vector
    for i, row in enumerate(rows):
        table[i] = row["vector"]
    sent = vectors.sparkSession.sparkContext.broadcast(({row["word"]: i for i, row in enumerate(rows)}, table))

    @F.pandas_udf("array<double>")
    def embed(verses: pd.Series) -> pd.Series:
        places, table = sent.value
        unknown = len(table) - 1
        return pd.Series([table[[places.get(w, unknown) for w in verse]].mean(0) if len(verse) else table[unknown] for verse in verses])

    return embed
