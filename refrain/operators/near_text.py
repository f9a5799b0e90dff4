"""Groups of texts that share most of their runs of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from refrain.functions.text import clean_text, tokenize_cleaned

RUN = 3
#: Two texts with similarity s agree in a band with probability s**ROWS; at 0.8 all 20 bands fail in 0.04% of cases.
BANDS, ROWS = 20, 5

_SIGNATURE = StructType().add("runs", ArrayType(LongType())).add("bands", ArrayType(LongType()))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


@F.pandas_udf(_SIGNATURE)
def signature(words: pd.Series) -> pd.DataFrame:
    """Distinct hashed runs of three words, and one hash per band of least values (MinHash), from hashed words."""
    rng = np.random.default_rng(42)
    factor, shift = rng.integers(1, 1 << 63, (2, BANDS * ROWS)).astype(np.uint64)
    power = np.array([3, 5, 7], np.uint64) ** np.uint64(9)

    def sign(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(text) < RUN:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashed = np.asarray(text, np.int64).view(np.uint64)
        runs = np.unique(_mix(sum(hashed[i: len(hashed) - RUN + 1 + i] * power[i] for i in range(RUN))))
        least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(runs), 4096):  # keeps the table of a very long text small
            least = np.minimum(least, _mix(runs[i: i + 4096, None] * (factor | np.uint64(1)) + shift).min(0))
        bands = _mix(least.reshape(BANDS, ROWS) * factor[:ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64)
        return runs.view(np.int64), bands.view(np.int64)

    return pd.DataFrame([sign(text) for text in words], columns=["runs", "bands"])


def similarity(a: Column, b: Column) -> Column:
    """Share of the distinct runs of either text that both have."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def connected(links: DataFrame) -> DataFrame:
    """``node, group``: the smallest id that each id of ``a, b`` links reaches.

    Every id takes the smallest group among its neighbours and then the group of that group, until nothing changes.  Each
    round is written to the session's checkpoint folder.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")).checkpoint()
    while True:
        near = both.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        moved = groups.join(near, F.col("node") == F.col("a")).select("node", F.col("group").alias("before"), F.least("group", "near").alias("next"))
        further = groups.select(F.col("node").alias("next"), F.col("group").alias("jump"))
        moved = moved.join(further, "next").select("node", "before", F.least("next", "jump").alias("group")).checkpoint()
        groups = moved.select("node", "group")
        if moved.filter("before != group").isEmpty():
            return groups


def near_text_groups(texts: DataFrame, key: str = "song_id", text: str = "lyrics", least: float = 0.7) -> DataFrame:
    """``key, group_id``: groups of texts that are linked by pairs with a similarity of at least ``least``.

    Case and punctuation don't count.  Texts with the same words are one text.  Others meet in bands of a MinHash signature; in each
    bucket of a band they are compared with its smallest and its largest id, so a bucket of n texts costs 2n
    comparisons.  The group's id is its smallest key.  Null texts have no words.
    """
    words = F.transform(F.filter(tokenize_cleaned(clean_text(F.coalesce(text, F.lit("")))), lambda w: w != ""), lambda w: F.xxhash64(w))
    hashed = texts.select(F.col(key).alias("key"), words.alias("words")).withColumn("same", F.sha2(F.to_json("words"), 256)).checkpoint()
    first = hashed.groupBy("same").agg(F.min("key").alias("id"))
    distinct = (hashed.join(first, (hashed["same"] == first["same"]) & (F.col("key") == F.col("id")), "left_semi")
                .select(F.col("key").alias("id"), signature("words").alias("s")).select("id", "s.runs", "s.bands").checkpoint())
    placed = distinct.select("id", F.explode("bands").alias("band"))
    ends = placed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    met = placed.join(ends, "band").select("id", F.explode(F.array("low", "high")).alias("other")).filter("id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    runs = distinct.select("id", "runs")
    compared = met.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
    links = compared.filter(similarity(F.col("runs_a"), F.col("runs_b")) >= least).select("a", "b")
    groups = connected(links)
    roots = first.join(groups, F.col("id") == F.col("node"), "left").select("same", F.coalesce("group", "id").alias("group_id"))
    return hashed.join(roots, "same").select(F.col("key").alias(key), "group_id")
