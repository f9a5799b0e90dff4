"""Plain-Python versions of the text stages, used to check the Spark jobs row by row."""

import math
import re

import regex

from refrain.functions.stemming import stem
from refrain.functions.text import ENGLISH_STOP_WORDS

_WS = re.compile(r"[ \t\n\x0b\x0c\r]")
_NOT_KEPT = regex.compile(r"[^\p{Alphabetic} \t\n\x0b\x0c\r]")
_STOP = {w.lower() for w in ENGLISH_STOP_WORDS}


def clean(text):
    return None if text is None else _NOT_KEPT.sub("", text.lower())


def tokens(cleaned):
    if cleaned is None:
        return None
    c = cleaned.lower()
    if c == "":
        return [""]
    parts = _WS.split(c)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words(text):
    t = tokens(clean(text))
    return None if t is None else [w for w in t if w.lower() not in _STOP]


def verse(text):
    w = words(text)
    return None if w is None else [stem(x) for x in w]


def lines(text):
    body = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", body)


def nearest_rank(values, q):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(q * len(ordered))) - 1]
