"""SentencePiece encoding and decoding of BPE models, many words at a time.

Words of equal length advance together through a Viterbi search.  At every position, hashes of the
substrings that end there probe the sorted keys of the model's pieces, and the best candidate's
length is stored as a backpointer.  A candidate counts only if merging by score would leave the
boundary before it, which makes the result the model's own encoding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.rolling import mix
from refrain.llm.tokens import WordCache, slices

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 40
_WORD_END = re.compile(r"(?<=[^ ])(?= )")


class PieceModel:
    """Tables of a SentencePiece BPE model with byte fallback, from the content of its file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        self.name = hashlib.md5(content).hexdigest()
        every = range(model.get_piece_size())
        text = [model.id_to_piece(i) for i in every]
        normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.bytes = [b"" if model.is_control(i) else bytes([int(text[i][3:5], 16)]) if model.is_byte(i)
                      else text[i].replace(SPACE, " ").encode() for i in every]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal.sort(key=lambda i: (-model.get_score(i), i))
        names = [text[i] for i in normal]
        rank = {name: r for r, name in enumerate(names)}
        self.ids = np.array([*normal, model.unk_id()])  # by rank; the last entry stands for characters without a piece
        self.longest = max(map(len, names))
        self.powers = np.array([pow(int(_BASE), n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        self.joined = {a + b for name in names for a, b in zip(name, name[1:])}

        # Merges: all pairs of pieces that join to a piece, and the last merge that makes each piece.
        single = np.array([len(name) == 1 for name in names] + [True])
        self.born = np.where(single, -1, np.arange(len(names) + 1))
        pairs, self.left, self.right = {}, np.full(len(names) + 1, -1), np.full(len(names) + 1, -1)
        self.whole = single.copy()
        for r, name in enumerate(names):
            for cut in range(1, len(name)):
                a, b = rank.get(name[:cut]), rank.get(name[cut:])
                if a is not None and b is not None:
                    pairs[a * (len(names) + 1) + b] = r
        self.pair_keys = np.array(sorted(pairs))
        self.pair_rank = np.array([pairs[k] for k in self.pair_keys.tolist()])
        for r, name in enumerate(names):
            if len(name) > 1:
                parts = [rank.get(c, len(names)) for c in name]
                while len(parts) > 1:
                    best, at = min((pairs.get(a * (len(names) + 1) + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                    if best == _NEVER:
                        break
                    if len(parts) == 2:
                        self.left[r], self.right[r], self.whole[r] = *parts, True
                    parts[at: at + 2] = [best]

        codes = np.zeros((len(names), self.longest), np.uint32)
        for r, name in enumerate(names):
            codes[r, : len(name)] = list(map(ord, name))
        key = np.array([self._hashes(codes[r: r + 1, : len(name)])[0, -1] for r, name in enumerate(names)], np.uint64)
        self.order = np.argsort(key)
        self.keys, self.codes = key[self.order], codes

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        """Prefix hashes of rows of characters."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _BASE + mix(codes[:, i] + np.uint64(1))
        return out

    def _stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the boundary between neighbouring pieces a and b.

        Undoes the merges on both sides of the boundary from the last to the first, and looks for
        a pair across it that would have been merged before.
        """
        stays = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a.copy(), b.copy()
        until_x, until_y = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            key = x * len(self.ids) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_rank[at], _NEVER)
            crossed = (rank < until_x) & (rank <= until_y) & (rank < _NEVER)
            stays[rows[crossed]] = False
            more = ~crossed & ((self.born[x] >= 0) | (self.born[y] >= 0))
            rows, x, y, until_x, until_y = (v[more] for v in (rows, x, y, until_x, until_y))
            undo = self.born[x] > self.born[y]
            until_x, until_y = np.where(undo, self.born[x], until_x), np.where(undo, until_y, self.born[y])
            x, y = np.where(undo, self.right[x], x), np.where(undo, y, self.left[y])
        return stays

    def _search(self, codes: np.ndarray) -> list[list[int]]:
        """Ranks of the pieces of equally long words; characters without a piece have the last rank."""
        n, length = codes.shape
        unknown = len(self.ids) - 1
        total = self._hashes(codes)
        piece, back = np.full((n, length + 1), -1), np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            for size in range(1, min(end, self.longest) + 1):
                key = total[:, end] - total[:, end - size] * self.powers[size]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                rows = np.flatnonzero(self.keys[at] == key)
                found = self.order[at[rows]]
                same = (self.codes[found, :size] == codes[rows, end - size: end]).all(1) & self.whole[found]
                rows, found = rows[same], found[same]
                if end > size:
                    keep = self._stays(piece[rows, end - size], found)
                    rows, found = rows[keep], found[keep]
                better = size > back[rows, end]
                piece[rows[better], end], back[rows[better], end] = found[better], size
            lost = back[:, end] == 0
            piece[lost, end], back[lost, end] = unknown, 1
        out: list[list[int]] = []
        for pieces, sizes in zip(piece.tolist(), back.tolist()):
            found, at = [], length
            while at:
                found.append(pieces[at])
                at -= sizes[at]
            out.append(found[::-1])
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words; a blank is an ordinary character of a word."""
        words = [w.replace(" ", SPACE) for w in words]
        # Long words are cut where no piece holds both neighbours, so that they stay short.
        parts = [[w] if len(w) < 32 else self._cut(w) for w in words]
        distinct = sorted({p for x in parts for p in x if p}, key=len)
        found: dict[str, list[int]] = {}
        lengths = np.array(list(map(len, distinct)))
        unknown = len(self.ids) - 1
        for n in np.unique(lengths).tolist():
            group = distinct[np.searchsorted(lengths, n): np.searchsorted(lengths, n, "right")]
            codes = np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(group), n)
            for word, ranks in zip(group, self._search(codes)):
                if unknown in ranks:
                    found[word] = self._with_bytes(word, ranks)
                else:
                    found[word] = self.ids[ranks].tolist()
        return [[i for p in x if p for i in found[p]] for x in parts]

    def _cut(self, word: str) -> list[str]:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1: i + 1] not in self.joined), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _with_bytes(self, word: str, ranks: list[int]) -> list[int]:
        out, at = [], 0
        for r in ranks:
            if r == len(self.ids) - 1:
                out += [self.byte_ids[b] for b in word[at].encode()]
                at += 1
            else:
                out.append(int(self.ids[r]))
                at += int(np.count_nonzero(self.codes[r]))
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the blank that encoding puts first."""
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def blank_led(text: str) -> str:
    """The text as the model sees it: one blank put first, and its own sign for a blank read as one."""
    return " " + text.replace(SPACE, " ") if text else text


def split_pieces(text: str) -> list[str]:
    """Cut a text before every run of blanks; no piece goes on after a blank that follows a letter."""
    text = blank_led(text)
    if "\x01" in text or "  " in text:
        return _WORD_END.split(text)
    return text.replace(" ", "\x01 ").split("\x01")


_CACHES: dict[str, WordCache] = {}


def encode_pieces(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` of every text.  A null or empty text has no ids."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _encoded(batches, model, id_col):
            yield found

    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(encode, f"{id_col} {id_type}, ids array<int>")


def _encoded(batches: Iterator[pa.RecordBatch], model: PieceModel, id_col: str) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    """Texts and their ids, a bounded number of characters at a time."""
    cache = _CACHES.setdefault(model.name, WordCache(model.encode_words, split_pieces))  # kept between a worker's tasks
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices(list(map(len, texts))):
            ids, ends = cache.encode(texts[a:b])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
            yield texts[a:b], pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], [id_col, "ids"])


def decode_pieces(ids: DataFrame, model: PieceModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, text`` of every row of ids; null ids give an empty text."""
    id_type = ids.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [model.decode([] if x.as_py() is None else x.values.to_pylist()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], [id_col, "ids", "text"])

    return ids.select(id_col, "ids").mapInArrow(decode, f"{id_col} {id_type}, ids array<int>, text string")


def piece_report(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, n_ids, restored`` of every text: whether its ids decode to the text again.

    The model reads its own sign for a blank as one, so such a sign comes back as a blank.
    """
    types = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, ids array<int>, n_ids long, restored boolean"

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _encoded(batches, model, id_col):
            ids = found.column(1)
            restored = [model.decode(i.values.to_pylist()) == t.replace(SPACE, " ") for i, t in zip(ids, batch)]
            yield pa.RecordBatch.from_arrays(
                [*found.columns, ids.value_lengths().cast(pa.int64()), pa.array(restored, pa.bool_())],
                [id_col, "ids", "n_ids", "restored"])

    return docs.select(id_col, F.coalesce(text_col, F.lit(""))).mapInArrow(both, types)
