"""Mixing of sources to target weights by whole documents.

A source that is smaller than its target is taken as often as it fits in whole.  What is left of its budget
is filled with single documents whose sizes add up to it, a subset-sum problem over the source's sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refrain.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"

#: Documents that are ranked together, on average, when some of one size are chosen.
SLOT_ROWS = 1_000


def nearest_sum(sizes: Sequence[int], counts: Sequence[int], budget: int, seed: int = 42) -> np.ndarray:
    """How many items of each size to take so that their sum comes nearest to the budget.

    A bounded knapsack: every count is split into powers of two and a rest, and each part may be added to the
    sums reached before.  The sums are the bits of one number, and each new sum remembers the part that reached it.
    Parts come in seeded order, so no size is preferred.  Of two equally near sums the smaller is taken.
    """
    parts = []
    for i, (size, count) in enumerate(zip(map(int, sizes), map(int, counts))):
        count, times = min(count, budget // size + 1), 1
        while count > 0:
            parts.append((i, min(times, count), size * min(times, count)))
            count, times = count - times, times * 2
    taken = np.zeros(len(sizes), np.int64)
    if not parts or budget <= 0:
        return taken
    limit = budget + int(max(sizes))
    reached, all_sums = 1, (1 << (limit + 1)) - 1
    last = np.full(limit + 1, -1, np.int32)
    for at in np.random.default_rng(seed).permutation(len(parts)):
        new = (reached << parts[at][2]) & all_sums & ~reached
        if new:
            bits = np.frombuffer(new.to_bytes(limit // 8 + 1, "little"), np.uint8)
            last[np.flatnonzero(np.unpackbits(bits, bitorder="little")[: limit + 1])] = at
            reached |= new
        if reached >> budget & 1:
            break
    found = np.append(np.flatnonzero(last >= 0), 0)
    total = int(min(found, key=lambda s: (abs(int(s) - budget), s)))
    while total:
        i, times, step = parts[last[total]]
        taken[i] += times
        total -= step
    return taken


def choose_sizes(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 42) -> np.ndarray:
    """How many documents of each size to take, given the number there is of each.

    All but a rest of a few times the longest document is spent in proportion, so that the choice has the
    source's mix of sizes; `nearest_sum` then meets the rest.  Memory grows with the longest document only.
    """
    taken = np.zeros(len(sizes), np.int64)
    words = [int(s) * int(n) for s, n in zip(sizes, counts)]
    if not sum(words):
        return taken
    rough, total, seen, spent = max(0, budget - 2 * int(max(sizes))), sum(words), 0, 0
    for i in np.argsort(-sizes):
        if sizes[i]:
            seen += words[i]
            taken[i] = min(int(counts[i]), (rough * seen // total - spent) // int(sizes[i]))
            spent += int(taken[i]) * int(sizes[i])
    some = np.flatnonzero((sizes > 0) & (counts > taken))
    taken[some] += nearest_sum(sizes[some], (counts - taken)[some], budget - spent, seed)
    return taken


def _numbered(sources: DataFrame) -> DataFrame:
    """Add ``number``, the place of each source by name, counted from 0, nulls last."""
    ordered = staged(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()), "sources")
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy(F.shiftright("at", 33).alias("part")).count().collect()):
        offsets += [F.lit(part), F.lit(before - (part << 33))]
        before += n
    if not offsets:
        return ordered.withColumn("number", F.col("at"))
    return ordered.withColumn("number", F.col("at") + F.element_at(F.create_map(*offsets), F.shiftright("at", 33)))


def target_sizes(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """Add ``number`` and ``target`` to sources given as ``source, source_size``.

    All sizes together are shared by weight; weights repeat in the order of names.  No target exceeds ``repeats``
    times its source, and what the full ones leave is shared again by weight among the others.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    table = _numbered(sources).withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(repeats))
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    full, share = F.lit(False), None
    while True:
        left, open_weight = table.agg(F.lit(total) - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                                      F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if not open_weight or (left, open_weight) == share:
            break
        share = left, open_weight
        full = F.col("weight") * (left / open_weight) > F.col("most")
    target = F.least("most", F.col("weight") * (share[0] / share[1])) if share else F.col("most")
    return table.select("source", "source_size", "number", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), repeats: int = 3, seed: int = 42, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document is taken so that its source's words come near its target.

    The size of a document is its number of words; a null text has none.  Weights repeat over the sources in
    the order of their names, a null source last, and the mix has as many words as the documents.  A document is
    taken at most ``repeats`` times.  Which documents of one size are taken depends on the seed and their ids only.  Rows
    that share an id are separate documents.

    Returns one row per input row: ``id_col, size, source_size, target`` (of its source), ``taken`` (words, with
    repeats) and ``copies``.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    sizes = staged(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = staged(target_sizes(sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, repeats),
                     "targets")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)  # the choice depends on the order
        whole, budget = 0, 0
        if group["source_size"][0]:
            whole = int(group["target"][0] // group["source_size"][0])
            budget = round(group["target"][0] - whole * int(group["source_size"][0]))
        some = choose_sizes(group["size"].to_numpy(), group["n"].to_numpy(), budget, seed)
        return group.assign(whole=whole, some=some)[["number", "size", "n", "source_size", "target", "whole", "some"]]

    same = sizes["source"].eqNullSafe(sources["source"])
    # One group holds a source's distinct sizes, so it is bounded by the longest document.
    plan = (sizes.join(sources, same).select("number", "size", "n", "source_size", "target").groupBy("number")
            .applyInPandas(choose, "number long, size long, n long, source_size long, target double, whole long, some long"))
    names = sources.select(F.col("source").alias("name"), "number")
    plan = staged(plan.join(names, "number"), "size-choice")
    # Documents of one size are dealt to slots by a hash of their id and taken slot by slot, so no task ranks them all.
    mixed = F.xxhash64("id", F.lit(seed))
    placed = staged(rows.join(plan.withColumnRenamed("size", "of"), F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("of")))
                    .select("id", "number", "size", "n", "source_size", "target", "whole", "some", mixed.alias("mixed"),
                            F.pmod(mixed, F.ceil(F.col("n") / SLOT_ROWS)).alias("slot")), "placed")
    partly = (F.col("some") > 0) & (F.col("some") < F.col("n"))
    key = ["number", "size", "slot"]
    before = F.sum("rows").over(Window.partitionBy("number", "size").orderBy("slot")) - F.col("rows")
    quotas = staged(placed.where(partly).groupBy(*key, "some").agg(F.count("*").alias("rows"))
                    .select(*key, (F.col("some") - before).alias("quota")).where("quota > 0"), "quotas")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("mixed", "id"))
    ranked = placed.where(partly).withColumn("rank", rank).join(quotas, key, "left")
    picked = F.coalesce(F.col("rank") <= F.col("quota"), F.lit(False))
    settled = placed.where(~partly).withColumn("picked", F.col("some") > 0)
    copies = F.col("whole") + F.col("picked").cast("long")
    return ranked.withColumn("picked", picked).select(*settled.columns).unionByName(settled).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))
