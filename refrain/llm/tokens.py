"""Token ids of whole texts, with every distinct word encoded once per Python worker."""

from __future__ import annotations

import gc
import os
import re
from collections import defaultdict
from collections.abc import Callable
from itertools import chain, count, islice
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_BLANKS_AROUND_BLANK = re.compile(r"\s \s")
_WORD_END = re.compile(r"(?<=\S)(?= )")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; tasks get the content, since they may not see the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def split_words(text: str) -> list[str]:
    """Cut a text before blanks, where these tokenizers always start a new word.

    A blank between two other white-space characters belongs to their run, so such texts are cut
    only where a word ends.
    """
    if "\x01" in text or _BLANKS_AROUND_BLANK.search(text):
        return _WORD_END.split(text)
    return text.replace(" ", "\x01 ").split("\x01")


def text_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """`split_words` for a tokenizer with special tokens, whose strings it finds before all else.

    Each such string is a word of its own, and the texts around it are cut separately.
    """
    added = tokenizer.get_added_tokens_decoder().values()
    if odd := [t.content for t in added if t.lstrip or t.rstrip or t.single_word or t.normalized]:
        raise ValueError(f"special tokens that depend on the text around them are not supported: {odd}")
    if not added:
        return split_words
    # Longer strings first, as the tokenizer prefers them.
    special = re.compile(f"({'|'.join(map(re.escape, sorted((t.content for t in added), key=len, reverse=True)))})")

    def split(text: str) -> list[str]:
        if not special.search(text):
            return split_words(text)
        parts = special.split(text)
        return [word for i, part in enumerate(parts) for word in ([part] if i % 2 else split_words(part))]

    return split


class WordCache:
    """Encodes texts word by word and remembers the ids of the words it has seen.

    ``encode_words`` gives the ids of a list of words, ``split`` cuts a text where encodings are
    independent.  The memory is bounded: it is emptied when it holds ``max_words`` words.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]],
                 split: Callable[[str], list[str]] = split_words, max_words: int = 500_000):
        self.encode_words, self.split, self.max_words = encode_words, split, max_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # numbers a word when it is first looked up
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        # This makes very many small lists without cycles, which the collector would only walk again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            found = self.encode_words(words)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) + self.ends[-1]
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.ends = np.concatenate([self.ends, ends])
            del found
        finally:
            if collects:
                gc.enable()

    def encode(self, texts: list[str], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id`` if given, and where each text's ids end."""
        words: list[str] = []
        last = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words += self.split(text)
            last[i] = len(words)
        if len(self.known) > self.max_words:
            self._clear()
        word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if new := list(islice(self.known, len(self.ends) - 1, None)):
            self._learn(new)
        start, size = self.ends[word], self.ends[word + 1] - self.ends[word]
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - after[:-1], size) + np.arange(after[-1])]
        ends = after[last]
        if end_id is None:
            return ids, ends
        return np.insert(ids, ends, end_id).astype(np.uint32), ends + np.arange(1, len(texts) + 1)


_LETTERS = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA)]
_LETTER_RUN = re.compile(f" ?[{''.join(_LETTERS)}]+(?=[\\x00-@\\[-`{{-\\x7f]|\\Z)")


def word_encoder(tokenizer: Tokenizer, at_once: int = 5_000) -> Callable[[list[str]], list[list[int]]]:
    """A function that gives the ids of words, several times faster than the tokenizer's own call.

    A run of Latin letters is always one token group of these tokenizers, so it goes straight to the
    merging model, in the spelling the tokenizer gives its letters.  The rest of a word, usually
    punctuation that many words share, takes the ordinary way.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    shown = lambda text: "".join(group for group, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text)))
    spelling = {ord(c): shown(c) for c in _LETTERS} | {ord(" "): shown(" a").removesuffix("a")}
    merge, run = tokenizer.model.tokenize, _LETTER_RUN.match

    def encode(words: list[str]) -> list[list[int]]:
        heads = [found[0] if (found := run(word)) else "" for word in words]
        tails = [word[len(head):] for word, head in zip(words, heads)]
        ids = {head: [token.id for token in merge(head.translate(spelling))] for head in set(heads)}
        others = sorted(set(tails) - ids.keys())
        for i in range(0, len(others), at_once):
            part = others[i: i + at_once]
            ids.update(zip(part, [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]))
        return [ids[head] + ids[tail] for head, tail in zip(heads, tails)]

    return encode


_CACHES: dict[int, WordCache] = {}


def word_cache(tokenizer: str) -> WordCache:
    """The worker's cache for a `tokenizers` file, kept between tasks.

    As with the tokenizer's own default, the string of a special token in a text gives that token.
    """
    key = hash(tokenizer)
    if key not in _CACHES:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_str(tokenizer)
        _CACHES[key] = WordCache(word_encoder(loaded), text_splitter(loaded))
    return _CACHES[key]


def slices(sizes: list[int], most: int = 2_000_000):
    """Ranges of consecutive rows that hold at most ``most`` characters, or one longer row."""
    first = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > most:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(sizes):
        yield first, len(sizes)
