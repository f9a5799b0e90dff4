"""English Snowball (Porter2) stemming as a Spark column function.

:func:`stem` is the plain Python word stemmer, written from the published description of
the Porter2 algorithm.  :func:`stem_words` wraps it in an Arrow UDF over ``array<string>``
columns: each Arrow batch is flattened, its distinct words are stemmed once (with a bounded
cache shared by the batches of a task), and the lists are rebuilt with the original offsets,
so only the word arrays cross into Python and no shuffle is needed.
"""

from __future__ import annotations

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole words with a fixed stem, checked before any rule.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}

# Words left as they are after step 1a.
_AFTER_1A_EXCEPTIONS = frozenset(
    ("inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed")
)

# Prefixes after which region R1 starts.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous",
    "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(ch: str) -> bool:
    return ch in _VOWELS


def _region_after_vowel_consonant(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, searching from ``start``."""
    n = len(word)
    i = start
    while i < n and not _is_vowel(word[i]):
        i += 1
    while i < n and _is_vowel(word[i]):
        i += 1
    return i + 1 if i < n else n


def _ends_short_syllable(word: str, end: int) -> bool:
    """Whether ``word[:end]`` ends in a short syllable."""
    if end >= 3:
        a, b, c = word[end - 3], word[end - 2], word[end - 1]
        if not _is_vowel(a) and _is_vowel(b) and not _is_vowel(c) and c not in "wxY":
            return True
    if end == 2:
        return _is_vowel(word[0]) and not _is_vowel(word[1])
    return False


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        suffix = s[0] if isinstance(s, tuple) else s
        if word.endswith(suffix) and (best is None or len(suffix) > len(best)):
            best = suffix
    return best


def stem(word: str | None) -> str | None:
    """Porter2 stem of a word, lower-cased first.  Null stays null; words of two letters or fewer stay."""
    if word is None:
        return None
    w = word.lower()
    if w in _EXCEPTIONS:
        return _EXCEPTIONS[w]
    if len(w) <= 2:
        return w

    # Prelude: drop a leading apostrophe and mark consonant-y as Y.
    if w.startswith("'"):
        w = w[1:]
    chars = list(w)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
    w = "".join(chars)

    # Regions.
    p1 = None
    for prefix in _R1_PREFIXES:
        if w.startswith(prefix):
            p1 = len(prefix)
            break
    if p1 is None:
        p1 = _region_after_vowel_consonant(w, 0)
    p2 = _region_after_vowel_consonant(w, p1)

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if w.endswith(suffix):
            w = w[: -len(suffix)]
            break

    # Step 1a.
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ied") or w.endswith("ies"):
        w = w[:-3] + ("i" if len(w) > 4 else "ie")
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if any(_is_vowel(ch) for ch in w[:-2]):
            w = w[:-1]

    if w in _AFTER_1A_EXCEPTIONS:
        return w

    # Step 1b.
    suffix = _longest_suffix(w, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix in ("eed", "eedly"):
        if len(w) - len(suffix) >= p1:
            w = w[: -len(suffix)] + "ee"
    elif suffix is not None:
        stem_part = w[: -len(suffix)]
        if any(_is_vowel(ch) for ch in stem_part):
            w = stem_part
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(_DOUBLES):
                w = w[:-1]
            elif len(w) == p1 and _ends_short_syllable(w, len(w)):
                w += "e"

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        w = w[:-1] + "i"

    # Step 2.
    suffix = _longest_suffix(w, _STEP2)
    if suffix is not None and len(w) - len(suffix) >= p1:
        stem_part = w[: -len(suffix)]
        if suffix == "ogi":
            if stem_part.endswith("l"):
                w = stem_part + "og"
        elif suffix == "li":
            if stem_part and stem_part[-1] in _LI_ENDINGS:
                w = stem_part
        else:
            w = stem_part + dict(_STEP2)[suffix]

    # Step 3.
    suffix = _longest_suffix(w, _STEP3)
    if suffix is not None and len(w) - len(suffix) >= p1:
        stem_part = w[: -len(suffix)]
        if suffix == "ative":
            if len(w) - len(suffix) >= p2:
                w = stem_part
        else:
            w = stem_part + dict(_STEP3)[suffix]

    # Step 4.
    suffix = _longest_suffix(w, _STEP4)
    if suffix is not None and len(w) - len(suffix) >= p2:
        stem_part = w[: -len(suffix)]
        if suffix == "ion":
            if stem_part.endswith(("s", "t")):
                w = stem_part
        else:
            w = stem_part

    # Step 5.
    if w.endswith("e"):
        at = len(w) - 1
        if at >= p2 or (at >= p1 and not _ends_short_syllable(w, at)):
            w = w[:-1]
    elif w.endswith("l"):
        at = len(w) - 1
        if at >= p2 and w[at - 1] == "l":
            w = w[:-1]

    return w.replace("Y", "y")


class _BoundedCache(dict):
    """A word-to-stem dictionary that starts over once it holds ``limit`` entries."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit

    def lookup(self, word: str) -> str:
        hit = self.get(word)
        if hit is None:
            if len(self) >= self.limit:
                self.clear()
            hit = stem(word)
            self[word] = hit
        return hit


_CACHE = _BoundedCache(500_000)


def stem_arrow_strings(words: pa.Array) -> pa.Array:
    """Stem a flat Arrow string array, stemming each distinct value once."""
    if len(words) == 0:
        return pa.array([], type=pa.string())
    encoded = pc.dictionary_encode(words)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    distinct = encoded.dictionary.to_pylist()
    stems = pa.array([_CACHE.lookup(w) for w in distinct], type=pa.string())
    return pc.take(stems, encoded.indices)


def stem_arrow_lists(lists: pa.Array) -> pa.Array:
    """Stem every element of an Arrow ``list<string>`` array, keeping nulls and offsets."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    if isinstance(lists, pa.LargeListArray):
        lists = lists.cast(pa.list_(pa.string()))
    offsets = lists.offsets
    first, last = offsets[0].as_py(), offsets[-1].as_py()
    values = lists.values.slice(first, last - first)
    stemmed = stem_arrow_strings(values)
    rebased = pc.subtract(offsets, pa.scalar(first, offsets.type))
    return pa.ListArray.from_arrays(rebased, stemmed, mask=lists.is_null())


# The UDFs are pickled by value so that workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(ArrayType(StringType()))
def _stem_lists_udf(lists: pa.Array) -> pa.Array:
    return stem_arrow_lists(lists)


@F.arrow_udf(StringType())
def _stem_strings_udf(words: pa.Array) -> pa.Array:
    return stem_arrow_strings(words)


# Declared nondeterministic only so that the optimizer never copies the Python call into a
# filter or a second projection: each row then crosses into Python exactly once.
_STEM_LISTS = _stem_lists_udf.asNondeterministic()
_STEM_STRINGS = _stem_strings_udf.asNondeterministic()


def stem_words(words: str | Column) -> Column:
    """Stem every element of an ``array<string>`` column; null arrays stay null."""
    return _STEM_LISTS(F.col(words) if isinstance(words, str) else words)


def stem_word(word: str | Column) -> Column:
    """Stem a ``string`` column; null stays null."""
    return _STEM_STRINGS(F.col(word) if isinstance(word, str) else word)
