"""Connected components of a table of links, by joins that Spark can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.staging import discard_all, staged


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every linked id, itself included.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest id around it.  The links end as one star per component.  Each
    step is an aggregation with map-side combining and an equi-join.  Both tables are written before they are joined,
    so that Spark can split a node with very many links.

    Returns ``(node, component)`` with one row per id that occurs in a link between two different
    ids; ids without such a link, nulls and repeated links add no rows.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    past: list[str] = []  # folders that only the current round reads
    edges = staged(edges, "links", past)
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = staged(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least", past)
        large = staged(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links", past)
        least = staged(large.groupBy("u").agg(F.min("v").alias("m")), "least", past)
        small = large.join(least, "u")
        edges = staged(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                       .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links", next_round := [])
        discard_all(edges.sparkSession, past)
        past = next_round
        previous, state = state, _state(edges)
        if state == previous:
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.hash("u", "v"))).first())
