"""Label lookups as column expressions: index to name, name canonicalisation, probability maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from refrain.functions.text import GENRES

# Text given instead of a genre name when a class index has no label.
OUT_OF_BOUNDS = "PREDICTION_INDEX_OUT_OF_BOUNDS"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def labels_array(labels: Sequence[str]) -> Column:
    """The label list as a literal array column."""
    return F.array(*[F.lit(x) for x in labels]).cast("array<string>")


def label_index(name: str | Column, labels: Sequence[str]) -> Column:
    """Index (as double) of a label name in the label list; null when absent."""
    mapping = F.create_map(*[v for i, x in enumerate(labels) for v in (F.lit(x), F.lit(float(i)))])
    return F.when(_c(name).isNull(), F.lit(None).cast("double")).otherwise(F.try_element_at(mapping, _c(name)))


def decode_index(idx: str | Column, labels: Sequence[str]) -> Column:
    """The label at a 0-based index, null when the index is out of range."""
    i = _c(idx).cast("int")
    return F.when((i >= 0) & (i < len(labels)), F.get(labels_array(labels), i))


def decode_index_upper(idx: str | Column, labels: Sequence[str]) -> Column:
    """The label at an index in upper case, or the out-of-range marker."""
    return F.coalesce(F.upper(decode_index(idx, labels)), F.lit(OUT_OF_BOUNDS))


def canonical_name(raw: str | Column, domain: Sequence[str] = GENRES) -> Column:
    """The domain name equal to a raw value when case is ignored, in upper case; no trimming.

    Both sides are upper-cased and then lower-cased, which folds case per character, so
    ``ROCK`` and ``rock`` match ``rock`` while `` rock`` and ``hip-hop`` do not.
    """
    folded = F.lower(F.upper(_c(raw)))
    mapping = F.create_map(*[v for name in dict.fromkeys(domain) for v in (F.lit(name.lower()), F.lit(name.upper()))])
    return F.try_element_at(mapping, folded)


def probability_map(probabilities: str | Column, labels: Sequence[str]) -> Column:
    """Map each label name to its probability, in label-index order; extra names are left out."""
    p = _c(probabilities)
    n = F.least(F.size(p), F.lit(len(labels)))
    return F.when(
        p.isNotNull(),
        F.map_from_arrays(F.slice(labels_array(labels), 1, n), F.slice(p, 1, n)),
    )


def most_probable_label(probabilities: str | Column, labels: Sequence[str]) -> Column:
    """Name of the largest probability, lowest index on ties."""
    p = F.slice(_c(probabilities), 1, len(labels))
    pos = F.array_position(p, F.array_max(p))
    return F.when(_c(probabilities).isNotNull() & (pos > 0), F.get(labels_array(labels), (pos - 1).cast("int")))
