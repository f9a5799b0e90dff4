"""Column expressions of the text stages.

All of them are built-in Spark expressions, so they run inside whole-stage code generation,
work on batch and streaming DataFrames alike and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default label domain of the genre classifier, in its documented order.
GENRES: tuple[str, ...] = ("pop", "country", "blues", "jazz", "reggae", "rock", "hip hop", "rap")

# A label that is never accepted, even when a caller lists it in the domain.
UNKNOWN_LABEL = "unknown"

# Java's \w without the Unicode flag: ASCII letters, digits and underscore.
ASCII_WORD_CHARACTER = "[A-Za-z0-9_]"

# The six ASCII whitespace characters of Java's \s: space, tab, LF, VT, FF, CR.
_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
_NOT_LETTER_OR_WHITESPACE = "[^\\p{IsAlphabetic} \\t\\n\\x0B\\f\\r]"

# Spark ML's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in its own order.  Kept as text so that SQL outside a Spark session can use it too.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def normalize_label(label: str | Column) -> Column:
    """Lower-case a raw label after trimming U+0020 spaces only; tabs and other whitespace stay."""
    return F.lower(F.trim(col_of(label)))


def accepted_domain(domain: tuple[str, ...] | list[str] = GENRES) -> list[str]:
    """The domain as matched: distinct names in order, without the never-accepted label."""
    out: list[str] = []
    for name in domain:
        if name != UNKNOWN_LABEL and name not in out:
            out.append(name)
    return out


def in_domain(label: str | Column, domain: tuple[str, ...] | list[str] = GENRES) -> Column:
    """True when an already normalized label is one of the domain names, exactly."""
    names = accepted_domain(domain)
    c = col_of(label)
    return c.isin(names) if names else F.lit(False)


def has_word_character(text: str | Column, pattern: str = ASCII_WORD_CHARACTER) -> Column:
    """True when the text holds at least one ASCII letter, digit or underscore."""
    return col_of(text).rlike(pattern)


def clean_text(text: str | Column) -> Column:
    """Lower-case, then delete every character that is neither alphabetic nor ASCII whitespace.

    Characters are deleted, not replaced: ``Café-au_lait`` becomes ``caféaulait``.
    """
    return F.regexp_replace(F.lower(col_of(text)), _NOT_LETTER_OR_WHITESPACE, "")


def tokenize(clean: str | Column, drop_empty: bool = False) -> Column:
    """Lower-case and split at each single ASCII whitespace character.

    Leading or repeated separators give empty tokens; empty tokens at the end are dropped, so
    ``""`` gives ``[""]`` and ``" "`` gives ``[]``.  Null stays null.  ``drop_empty`` removes
    every empty token instead.
    """
    c = F.lower(col_of(clean))
    trimmed = F.regexp_replace(c, _WHITESPACE_CLASS + "+\\z", "")
    tokens = (
        F.when(c.isNull(), F.lit(None))
        .when((trimmed == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _WHITESPACE_CLASS, -1))
    )
    return F.filter(tokens, lambda w: w != "") if drop_empty else tokens


def remove_stop_words(tokens: str | Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order, repeats and empty tokens stay."""
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(col_of(tokens), lambda w: ~F.lower(w).isin(lowered))


# Stands in for a text made only of whitespace while tokenizing cleaned text; cleaning deletes
# control characters, so it never occurs in a cleaned text itself.
_ALL_WHITESPACE = "\u0001"


def tokenize_cleaned(cleaned: str | Column) -> Column:
    """:func:`tokenize` for text that :func:`clean_text` produced, referencing it only once.

    Cleaned text is already lower case and free of control characters, so a text made only of
    whitespace is first replaced by a marker, which is removed after splitting; each row's
    text then passes through two regular expressions and one split, with no repeated
    sub-expression.
    """
    marked = F.regexp_replace(col_of(cleaned), "^" + _WHITESPACE_CLASS + "+\\z", _ALL_WHITESPACE)
    trimmed = F.regexp_replace(marked, _WHITESPACE_CLASS + "+\\z", "")
    return F.array_remove(F.split(trimmed, _WHITESPACE_CLASS, -1), _ALL_WHITESPACE)


def text_to_words(text: str | Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS,
                  drop_empty: bool = False) -> Column:
    """Clean, tokenize and remove stop words in one expression; null text gives null."""
    tokens = tokenize_cleaned(clean_text(text))
    if drop_empty:
        tokens = F.filter(tokens, lambda w: w != "")
    lowered = sorted({w.lower() for w in stop_words})
    return F.filter(tokens, lambda w: ~w.isin(lowered))


def split_lines(text: str | Column) -> Column:
    """Cut a text at LF, CR LF or a lone CR; a break at the very end starts no extra line."""
    c = col_of(text)
    body = F.regexp_replace(c, "(\\r\\n|\\r|\\n)\\z", "")
    return F.when(c.isNull(), F.lit(None)).otherwise(F.split(body, "\\r\\n|\\r|\\n", -1))


def sql_list(values) -> str:
    """A SQL list literal of strings, for reference SQL outside a Spark session."""
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def sql_in(values) -> str:
    """A SQL ``IN`` list of strings, for reference SQL outside a Spark session."""
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


# Reference SQL fragments (DuckDB dialect) for the text stages over a column named `lyrics`.
CLEAN_SQL = r"regexp_replace(lower(lyrics), '[^\p{L}\p{Nl} \t\n\v\f\r]', '', 'g')"
TOKENS_SQL = r"""CASE WHEN clean IS NULL THEN NULL
  WHEN lower(clean) = '' THEN ['']
  WHEN regexp_replace(lower(clean), '[ \t\n\v\f\r]+$', '') = '' THEN []::VARCHAR[]
  ELSE regexp_split_to_array(regexp_replace(lower(clean), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') END"""
WORDS_SQL = ("list_filter(tokens, lambda w: NOT list_contains("
             + sql_list(sorted({w.lower() for w in ENGLISH_STOP_WORDS})) + ", lower(w)))")
KEPT_ROWS_SQL = ("lyrics IS NOT NULL AND genre IS NOT NULL AND regexp_matches(lyrics, '[A-Za-z0-9_]') "
                 "AND lower(trim(genre, ' ')) IN " + sql_in(GENRES))
