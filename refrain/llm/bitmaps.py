"""Broadcast filters of a fixed size for keys that live in a distributed table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def _slot(key: str) -> Column:
    return F.pmod(F.col(key), F.lit(SLOTS)) + 1  # Spark's bitmaps count from 1


def key_blocks(keys: DataFrame, key: str) -> DataFrame:
    """``block, bits``: the marked slots of all keys, in at most 2,048 rows of 4 kB, whatever the number of keys."""
    return (keys.select(_slot(key).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))


def in_blocks(key: str) -> Column:
    """The condition that joins a 64-bit key with the row of `key_blocks` that marks its slot."""
    bit = F.bitmap_bit_position(_slot(key)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (F.bitmap_bucket_number(_slot(key)) == F.col("block")) & (F.getbit(byte, bit % 8) == 1)


def key_bitmap(keys: DataFrame, key: str) -> np.ndarray:
    """Mark the slot of every key in 8 MB of bits, whatever the number of keys.

    A marked slot says that a key may occur, a clear one that it does not.  Callers must give the
    same result for any extra slot marked, so a full bitmap only costs time.
    """
    bitmap = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for row in key_blocks(keys, key).collect():
        bitmap[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key's slot is marked."""
    slot = keys.view(np.int64) & (SLOTS - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
