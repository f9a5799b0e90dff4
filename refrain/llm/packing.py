"""Packing documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.staging import staged
from refrain.llm.tokens import slices, word_cache


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document: at most ``capacity`` ids each, the first one the shortest.

    ``tokenizer`` is the content of a `tokenizers` file.  A null text counts as an empty one, which
    still has its closing id; repeated rows give repeated pieces.

    Returns ``id_col, piece, start, length, ids_crc32``.
    """
    id_type = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(list(map(len, texts))):
                ids, ends = cache.encode(texts[a:b], end_id)
                begins = np.concatenate([[0], ends[:-1]])
                n = ends - begins
                pieces = (n + capacity - 1) // capacity
                row = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = n[row] - (pieces[row] - 1) * capacity
                start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first)
                at = begins[row] + start
                crc = [zlib.crc32(ids[i:j]) for i, j in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(row)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    [id_col, "piece", "start", "length", "ids_crc32"])

    schema = f"{id_col} {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(cut, schema)


def place(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing of sizes given in falling order: sequence and offset of each.

    An item goes where the sum of squares of the numbers of open sequences per free space becomes
    smallest, and opens a new sequence only when it fits into none.
    """
    count = np.zeros(capacity + 1, np.int64)  # open sequences by free space; full ones are closed
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used = 0
    for i, size in enumerate(sizes.tolist()):
        have = count[size:]
        # Moving one sequence from free space g to g - size changes the sum by twice this, plus 2;
        # filling it up takes it out of the sum.
        change = count[: capacity + 1 - size] - have
        change[0] = -have[0]
        change[have == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if have[best]:
            free = size + best
            count[free] -= 1
            target = open_[free].pop()
        else:
            free, target, used = capacity, used, used + 1
        sequence[i], offset[i] = target, capacity - free
        if free > size:
            count[free - size] += 1
            open_[free - size].append(target)
    return sequence, offset


def pack(pieces: DataFrame, keys: list[str], capacity: int = 2048, per_shard: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    Pieces are dealt by a hash of their keys into shards of about ``per_shard`` rows, each packed on
    its own: a shard wastes about one sequence.  Offsets have no gaps, and no piece is dropped.
    """
    shards = max(1, round(pieces.count() / per_shard))

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", *keys], ascending=[False, *[True] * len(keys)])
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="shard").assign(sequence_id=(int(key[0]) << 40) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards)))
            .groupBy("shard").applyInPandas(fill, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as possible.

    Returns one row per piece: the columns of `token_pieces`, ``sequence_id`` and ``offset``.
    An empty table gives an empty result.
    """
    pieces = staged(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    return pack(pieces, [id_col, "piece"], capacity)
