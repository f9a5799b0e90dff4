"""Token files: ids in canonical, length-limited Huffman codes.

A token folder holds two Parquet tables.  ``code`` has the code length of every id that occurs;
the codes follow from the lengths.  ``documents`` has one independent block of bits per document, in
ascending id order over its files (column ``part`` numbers them), with the bit offset of every
512th id, so decoding may begin at any of these checkpoints.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refrain.llm.staging import discard, fresh_folder
from refrain.llm.tokens import slices, word_cache

CHECKPOINT = 512


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Ids of every text, closed by ``end_id``: ``id_col, ids``.  A null text counts as empty."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(list(map(len, texts))):
                ids, ends = cache.encode(texts[a:b], end_id)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                 pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], [id_col, "ids"])

    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(encode, f"{id_col} {id_type}, ids array<int>")


def code_lengths(counts: np.ndarray, max_bits: int = 16) -> np.ndarray:
    """Huffman code lengths of at most ``max_bits`` bits for positive counts, by package-merge."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different ids need codes of more than {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weight = counts[order].astype(np.float64)
    row, leaf = weight, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([weight, pairs])
        rank = np.argsort(merged, kind="stable")
        row = merged[rank]
        leaf.append(rank < n)
    length, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(leaf):
        leaves = int(is_leaf[:take].sum())
        length[:leaves] += 1
        take = 2 * (take - leaves)
    out = np.zeros(n, np.int64)
    out[order] = length
    return out


class Code:
    """Canonical codes: shorter codes first, ids in ascending order within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.symbol, bits = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        self.units = (self.width + 30) // 16  # 16-bit units that a code may touch, wherever it starts
        span = np.left_shift(1, self.width - bits)  # entries of the decoding table for each code
        first = np.cumsum(span) - span
        size = int(self.symbol.max(initial=0)) + 1
        self.bits, self.code = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.bits[self.symbol], self.code[self.symbol] = bits, first >> (self.width - bits)
        self.table_id = np.zeros(1 << self.width, np.uint32)
        self.table_bits = np.ones(1 << self.width, np.int64)
        self.table_id[: span.sum()] = np.repeat(self.symbol, span)
        self.table_bits[: span.sum()] = np.repeat(bits, span)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of consecutive documents in 16-bit units, where each one's units end, and each id's bit."""
        bits = self.bits[ids]
        after = np.concatenate([[0], np.cumsum(bits)])
        begins = np.concatenate([[0], ends[:-1]])
        units = (after[ends] - after[begins] + 15) // 16
        unit_ends = np.cumsum(units)
        inside = after[:-1] - np.repeat(after[begins], ends - begins)
        at = inside + np.repeat((unit_ends - units) * 16, ends - begins)
        value = self.code[ids] << (16 * self.units - bits - (at & 15))
        size = int(unit_ends[-1]) if len(ends) else 0
        unit = at >> 4
        out = sum(np.bincount(unit + i, value >> 16 * (self.units - 1 - i) & 0xFFFF, size + self.units)[:size] for i in range(self.units))
        return out.astype(">u2"), unit_ends, inside

    def decode(self, units: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Ids of runs that begin at given bits; all runs advance together, one id a step."""
        out = np.zeros(int(count.sum()), np.uint32)
        order = np.argsort(-count, kind="stable")
        to, at, left = (np.cumsum(count) - count)[order], start[order].copy(), count[order]
        wide = np.concatenate([units, [0] * self.units]).astype(np.int64)
        live = np.searchsorted(-left, -np.arange(1, int(count.max(initial=0)) + 1), side="right")
        for step, n in enumerate(live.tolist()):
            p = at[:n]
            unit = p >> 4
            near = wide[unit]
            for i in range(1, self.units):
                near = near << 16 | wide[unit + i]
            window = near >> (16 * self.units - self.width - (p & 15)) & ((1 << self.width) - 1)
            out[to[:n] + step] = self.table_id[window]
            at[:n] += self.table_bits[window]
        return out


def write_token_files(ids: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``id_col, ids`` as a new token folder.  Ids are 0 or more; rows without ids stay."""
    spark = ids.sparkSession
    counts = (ids.select(F.explode("ids").alias("id")).groupBy("id").count().orderBy("id").toPandas())
    symbols, n = counts["id"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    lengths = code_lengths(n, max(16, (len(n) - 1).bit_length()))
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    code = Code(symbols, lengths)
    id_type = ids.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_pylist()
            for a, b in slices(sizes):
                flat = batch.column(1).slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(np.array(sizes[a:b], np.int64))
                units, unit_ends, inside = code.encode(flat, ends)
                begins = np.concatenate([[0], ends[:-1]]).tolist()
                marks = [inside[i:j:CHECKPOINT] for i, j in zip(begins, ends.tolist())]
                mark_ends = np.concatenate([[0], np.cumsum(list(map(len, marks)))])
                raw, cuts = units.tobytes(), (2 * np.concatenate([[0], unit_ends])).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes[a:b], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(mark_ends, pa.int32()), pa.array(np.concatenate(marks), pa.int64())),
                     pa.array([raw[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary())],
                    [id_col, "n_ids", "checkpoints", "bits"])

    # Put in order before they are coded: finding the ranges runs what comes before it twice.
    ordered = ids.select(id_col, "ids").repartitionByRange(id_col).sortWithinPartitions(id_col)
    (ordered.mapInArrow(encode, f"{id_col} {id_type}, n_ids long, checkpoints array<long>, bits binary")
     .withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", digest: bool = False) -> DataFrame:
    """Decode a token folder: ``id_col, start, n_tokens`` and ``ids``, or their crc32 with ``digest``.

    ``start`` counts the ids of all documents before this one.
    """
    table = spark.read.parquet(f"{path}/code").toPandas()
    code = Code(table["id"].to_numpy(np.int64), table["bits"].to_numpy(np.int64))
    blocks = spark.read.parquet(f"{path}/documents")
    id_type = blocks.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for a, b in slices(sizes.tolist()):
                n = sizes[a:b]
                raw = batch.column(4).slice(a, b - a).to_pylist()
                base = np.concatenate([[0], np.cumsum(list(map(len, raw)))])[:-1] * 8
                runs = -(-n // CHECKPOINT)
                row = np.repeat(np.arange(b - a), runs)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
                marks = batch.column(3).slice(a, b - a).flatten().to_numpy()
                ids = code.decode(np.frombuffer(b"".join(raw), ">u2"), marks + base[row],
                                  np.minimum(CHECKPOINT, n[row] - nth * CHECKPOINT))
                ends = np.concatenate([[0], np.cumsum(n)])
                if digest:
                    last = pa.array([zlib.crc32(ids[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in range(3)), last], ["part", id_col, "n_tokens", "ids"])

    rows = blocks.select("part", id_col, "n_ids", "checkpoints", "bits").mapInArrow(
        decode, f"part int, {id_col} {id_type}, n_tokens long, ids {'long' if digest else 'array<int>'}")
    before = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
              .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    upto = F.sum("n_tokens").over(Window.partitionBy("part").orderBy(id_col).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("upto", upto).join(F.broadcast(before), "part").select(
        id_col, (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens",
        F.col("ids").alias("ids_crc32" if digest else "ids"))


def round_trip(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode documents, write their token files and return each one's digest as read back."""
    spark = docs.sparkSession
    plain, path = fresh_folder(spark, "ids"), fresh_folder(spark, "token-files")
    encode_texts(docs, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd").parquet(plain)
    write_token_files(spark.read.parquet(plain), path, id_col)
    discard(spark, plain)
    return read_token_files(spark, path, id_col, digest=True)
