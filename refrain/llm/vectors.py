"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.links import components
from refrain.llm.staging import staged


class Tree:
    """Random splits of unit vectors into overlapping leaves.

    A split sends rows to the side of a threshold, and rows within ``margin`` of it to both.  The
    threshold is taken where the fewest rows lie near it, so tight groups are not cut.  A
    node that no direction splits without copying most of its rows stays a leaf.
    """

    def __init__(self, sample: np.ndarray, leaf_rows: int, margin: float, rng: np.random.Generator):
        self.margin, self.leaves = margin, 0
        self.root = self._grow(sample, leaf_rows, rng)

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> tuple | int:
        if len(rows) > leaf_rows:
            for _ in range(4):
                a, b = rows[rng.choice(len(rows), 2, replace=False)]
                size = np.linalg.norm(a - b)
                if size < 1e-6:
                    continue
                direction = (a - b) / size
                at = np.sort(rows @ direction)
                cuts = np.quantile(at, np.linspace(0.25, 0.75, 21))
                near = np.searchsorted(at, cuts + self.margin) - np.searchsorted(at, cuts - self.margin)
                if near.min() < 0.4 * len(rows):
                    cut, side = cuts[near.argmin()], rows @ direction
                    return (direction, cut, self._grow(rows[side < cut + self.margin], leaf_rows, rng),
                            self._grow(rows[side > cut - self.margin], leaf_rows, rng))
        self.leaves += 1
        return self.leaves - 1

    def find(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they fall into; a row near a threshold is in several."""
        found, todo = [], [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if isinstance(node, int):
                found.append((own, np.full(len(own), node)))
                continue
            direction, cut, low, high = node
            side = rows[own] @ direction
            todo += [(low, own[side < cut + self.margin]), (high, own[side > cut - self.margin])]
        row, leaf = zip(*found)
        return np.concatenate(row), np.concatenate(leaf)


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(1, initial=1e-300, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def block_pairs(placed: DataFrame, block_rows: int) -> DataFrame:
    """Rows of every leaf, dealt so that each two rows of a leaf meet in one group ``leaf, one, other``.

    ``placed`` has a ``node`` and its ``leaves``.  A leaf of more than ``block_rows`` rows is cut into blocks by a hash of
    the node, and each two blocks are a group, so no group grows with the leaf.  ``own`` is a row's block.
    """
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().where(F.col("count") > block_rows).select(
        "leaf", F.ceil(F.col("count") / block_rows).alias("blocks"))
    # The trees are fitted on a bounded sample, which bounds the number of leaves.
    rows = placed.withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf", "left")
    rows = rows.withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    return rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumns(
        {"one": F.least("own", "met"), "other": F.greatest("own", "met")}).drop("met", "blocks")


def _block_links(rows: pd.DataFrame, size: int, least: float, tile: int = 1024) -> pd.DataFrame:
    """Links between two blocks of a leaf, or within one, without those of vectors that share an earlier leaf.

    ``root`` is the smallest node that is linked with the node by these links, at any distance.
    """
    leaf, one, other = (rows[c].iloc[0] for c in ("leaf", "one", "other"))
    unit, node, copies = _unit(rows["vector"], size), rows["node"].to_numpy(), rows["copies"].to_numpy(np.float64)
    earlier = [np.asarray(x)[np.asarray(x) < leaf] for x in rows["leaves"]]
    names, at = np.unique(np.concatenate(earlier), return_inverse=True)
    shared = np.zeros((len(rows), len(names)), np.float32)
    shared[np.repeat(np.arange(len(rows)), list(map(len, earlier))), at] = 1
    a, b = (np.flatnonzero(rows["own"] == x) for x in (one, other))
    near = np.zeros((len(a), len(b)), bool)
    for i in range(0, len(a), tile):
        for j in range(0, len(b), tile):
            x, y = a[i: i + tile], b[j: j + tile]
            new = shared[x] @ shared[y].T == 0
            if new.any():
                near[i: i + tile, j: j + tile] = new & (unit[x] @ unit[y].T >= least)
    if one == other:
        np.fill_diagonal(near, False)
    n_links = np.zeros(len(rows))
    for i in range(0, len(a), tile):
        n_links[a[i: i + tile]] += near[i: i + tile] @ copies[b]
        if one != other:
            n_links[b] += copies[a[i: i + tile]] @ near[i: i + tile]
    # Only linked rows go on; their roots spread until nothing changes.
    own, met = near.any(1), near.any(0)
    near, a, b, root = near[own][:, met], a[own], b[met], node.copy()
    while near.size:
        before = root.copy()
        for i in range(0, len(a), tile):
            x, part = a[i: i + tile], near[i: i + tile]
            root[x] = np.minimum(root[x], np.where(part, root[b], np.iinfo(np.int64).max).min(1))
            root[b] = np.minimum(root[b], np.where(part, root[x][:, None], np.iinfo(np.int64).max).min(0))
        if (root == before).all():
            break
    linked = n_links > 0
    return pd.DataFrame({"node": node[linked], "root": root[linked], "n_links": n_links[linked].astype(np.int64)})


def near_vectors(vectors: DataFrame, least: float = 0.95, trees: int = 4, leaf_rows: int = 400, margin: float = 0.02,
                 sample_rows: int = 20_000, block_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors connected by a cosine of at least ``least``.

    The trees are fitted on about ``sample_rows`` vectors, chosen by a hash of their id; all vectors
    are then indexed and compared within the leaves they share, at most ``block_rows`` with as many at a time.
    Equal vectors enter the search once.  A pair is counted only in the first leaf that it shares.  Labels are not looked at.

    Vectors that are null, all zero, or hold a null or non-finite component are linked with nothing.
    Returns one row per input row: ``id_col, n_links, component_id, kept`` (the smallest id of a
    group stays).
    """
    rows = vectors.select(id_col, F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable(F.col("vector")))
    nodes = staged(good.groupBy("vector").agg(F.min(id_col).alias("node"), F.count("*").alias("copies")), "vectors")
    total, size = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = rows.where(~usable(F.col("vector"))).select(
        id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"))
    if not total:
        return alone.withColumn("kept", F.lit(True))
    part = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) <= int(1_000_000 * min(1, sample_rows / total))
    sample = _unit(nodes.where(part).orderBy("node").select("vector").toPandas()["vector"], size)
    rng = np.random.default_rng(7)
    forest = [Tree(sample, max(16, leaf_rows * len(sample) // total), margin, rng) for _ in range(trees)]
    base = np.cumsum([0, *(t.leaves for t in forest)])

    @F.pandas_udf("array<long>")
    def leaves(vector: pd.Series) -> pd.Series:
        unit = _unit(vector, size)
        row, leaf = map(np.concatenate, zip(*((r, leaf + b) for t, b in zip(forest, base) for r, leaf in [t.find(unit)])))
        order = np.lexsort((leaf, row))
        return pd.Series(np.split(leaf[order], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1]))

    placed = staged(nodes.withColumn("leaves", leaves("vector")), "leaves")
    found = staged(block_pairs(placed, block_rows).groupBy("leaf", "one", "other").applyInPandas(
        lambda x: _block_links(x, size, least), "node long, root long, n_links long"), "vector-links")
    groups = components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    result = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return good.join(result, "vector").select(id_col, "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))
