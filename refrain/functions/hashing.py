"""Seeded hash columns for reproducible splits and fold assignment.

A hash of a row key is independent of partitioning, file layout and task retries, so a split
or fold computed from it is the same in any run, cluster size or streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = 1 << 53


def uniform_hash(seed: int, *cols: str | Column, salt: str | None = None) -> Column:
    """A double in [0, 1) that depends only on the seed, the optional salt and the values."""
    parts = [F.lit(seed)] + ([F.lit(salt)] if salt is not None else [])
    parts += [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(_UNIT)).cast("double") / float(_UNIT)


def weighted_choice(u: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """Map a uniform value to ``names[i]`` with probability proportional to ``weights[i]``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must be non-empty and of equal length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    bound = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def fold_of(seed: int, key: str | Column, num_folds: int) -> Column:
    """A fold number in 0 .. num_folds-1, drawn independently of any split on the same key."""
    if num_folds < 2:
        raise ValueError("num_folds must be at least 2")
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("fold"), k), F.lit(num_folds)).cast("int")
