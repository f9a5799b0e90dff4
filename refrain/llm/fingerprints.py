"""Near-duplicate texts by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.links import components
from refrain.llm.staging import staged

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text: a bit is 1 if set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[min(shingle, len(words)) - 1:] - 1).tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (as a signed long) of every text; texts without words have 0."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py().encode(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"])

    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(run, f"{id_col} {id_type}, fingerprint long")


class BkTree:
    """Integers in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self, root: int):
        self.nodes = [(root, {})]

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a value; positions of the earlier values within the radius.

        Only children whose distance to the parent is within the radius of the value's own can
        hold a match.
        """
        found, todo = [], [0]
        while todo:
            at = todo.pop()
            other, children = self.nodes[at]
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(at)
            for d in range(distance - radius, distance + radius + 1):
                if d in children:
                    todo.append(children[d])
        at = 0
        while True:
            other, children = self.nodes[at]
            distance = (value ^ other).bit_count()
            if distance not in children:
                children[distance] = len(self.nodes)
                self.nodes.append((value, {}))
                return found
            at = children[distance]


def _star_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join each value of a tree to the first one of its linked group."""
    tree, parent = BkTree(values[0]), [0]

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values[1:], 1):
        parent.append(i)
        for j in tree.add(value, radius):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return [(i, r) for i in range(len(values)) if (r := root(i)) != i]


def near_links(values: DataFrame, radius: int, value: str = "fingerprint", node: str = "node") -> DataFrame:
    """Links ``a, b`` that connect all nodes whose distinct 64-bit values differ in up to ``radius`` bits.

    The bits are cut into ``radius + 2`` blocks.  Two near values agree in two blocks at least, so
    every pair of blocks names a shard, and each shard has a BK-tree of its own.
    Within a shard only the links to the first node of each group are returned.
    """
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for b in x) for x in blocks]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    shards = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col(value).bitwiseAND(F.lit(signed(a | b)))) for i, (a, b)
                                 in enumerate(combinations(masks, 2)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            rows = tuple(batch.column(i).to_numpy() for i in range(3))
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # a batch is sorted; its last shard may go on
            if last or held and held[-1][0][-1] != rows[0][0]:
                yield _links(held + [tuple(x[:last] for x in rows)])
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield _links(held)

    def _links(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        shard, bits, nodes = (np.concatenate(x) for x in zip(*parts))
        cuts = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1, append=shard[-1:] + 1)) if len(shard) else np.zeros(1, int)
        a, b = [], []
        for i in np.flatnonzero(np.diff(cuts) > 1).tolist():
            lo, hi = int(cuts[i]), int(cuts[i + 1])
            for x, y in _star_links(bits[lo:hi].view(np.uint64).tolist(), radius):
                a.append(nodes[lo + x])
                b.append(nodes[lo + y])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (values.select(shards.alias("shard"), value, node).repartition("shard")
            .sortWithinPartitions("shard", node).mapInArrow(search, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups of texts connected by fingerprints that differ in at most ``radius`` bits.

    A-Z count as a-z; words are runs of characters other than ASCII white space.  Texts without
    words, null ones included, have fingerprint zero and are linked like any other.  Copies of a
    fingerprint enter the search once.

    Returns one row per input row: ``id_col, fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id of the group).
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "nodes")
    groups = nodes.join(components(near_links(nodes, radius)), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
