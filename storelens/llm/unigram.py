"""SentencePiece encoding and decoding with a unigram model.

A text is cut into the pieces with the highest sum of log scores (Viterbi),
found by walking a double-array trie of all pieces over its UTF-8 bytes.
Characters that no piece covers are written as byte pieces. Blanks belong to
the pieces; as in SentencePiece, a text gets one leading blank, which decoding
takes off again, so decoding gives back exactly the text.

Pieces never continue past a word into the next blank, so words are encoded
one by one and each distinct word once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storelens.llm.chunk_ids import ChunkIds, spread

BLANK_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
#: Score of a character written as bytes, below the lowest piece.
UNCOVERED = 10.0
#: Characters of which one that the texts lack marks the cuts.
_MARKS = [chr(c) for c in (*range(1, 9), *range(14, 32), *range(0xE000, 0xF8FF))]
_WORDS_AT_ONCE = 20_000
#: Places in the table of the words that are cut at once; a longer word is taken alone.
_PLACES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Pieces:
    """The vocabulary: pieces with blanks as plain blanks, their ids and log scores, and the ids of the 256 bytes."""

    texts: Sequence[bytes]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        if bad := [p for p in self.texts if b"\n" in p or b" " in p.lstrip(b" ")]:
            raise ValueError(f"pieces must not hold a line break nor a blank after a letter: {bad[:3]}")

    @classmethod
    def read(cls, path: str) -> Pieces:
        """The vocabulary of a SentencePiece model file with byte pieces.

        Models that give pieces ranks instead of log scores (0, -1, -2...)
        get the scores of Zipf's law: the log of 1 / (rank + 1), normalised.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ids = np.array([i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))])
        scores = np.array([model.get_score(int(i)) for i in ids])
        usual = scores[scores > -1e8]
        if len(usual) > 1 and (np.diff(usual) == -1).mean() > 0.99:
            scores = -np.log(np.arange(1, len(ids) + 1)) - np.log(np.log(len(ids)) + np.euler_gamma)
        texts = [model.id_to_piece(int(i)).replace(BLANK_MARK, " ").encode() for i in ids]
        return cls(texts, ids, scores, byte_ids)


@dataclass(frozen=True)
class DoubleArray:
    """A trie in two arrays: from state s, byte c leads to t = base[s] + c if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, key in enumerate(keys):
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                node = children[node][c]
            ends[node] = number
        size = 2 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        free = bytearray(b"\x01") * size
        free[0], check[0], lowest = 0, 0, 1
        waiting = [(0, 0)]
        for node, state in waiting:
            value[state] = ends.get(node, -1)
            codes = sorted(children[node])
            if not codes:
                continue
            at = free.index(1, max(lowest, codes[0] + 1))
            while not all(free[at - codes[0] + c] for c in codes):
                at = free.index(1, at + 1)
            base[state] = at - codes[0]
            for c in codes:
                target = at - codes[0] + c
                free[target], check[target] = 0, state
                waiting.append((children[node][c], target))
            if at + 256 + codes[-1] > size - 512:
                more = size
                base, check, value = (np.concatenate([a, np.full(more, fill, np.int32)]) for a, fill in ((base, 0), (check, -1), (value, -1)))
                free, size = free + bytearray(b"\x01") * more, size + more
            lowest = free.index(1, lowest)
        return cls(base, check, value)


def _words(texts: pa.Array) -> pa.Array:
    """Each text's words with the blanks before them; line breaks stand alone."""
    mark = next(m for m in _MARKS if not pc.any(pc.match_substring(texts, m)).as_py())
    given = pc.replace_substring_regex(texts, r"\A(?s:(.))", r" \1")
    cut = pc.replace_substring_regex(given, "([^ ])( )", rf"\1{mark}\2")
    return pc.split_pattern(pc.replace_substring(cut, "\n", f"{mark}\n{mark}"), mark)


class Unigram:
    """Encodes and decodes texts with ``pieces``."""

    def __init__(self, pieces: Pieces, trie: DoubleArray | None = None):
        self.pieces = pieces
        self.trie = trie or DoubleArray.of(pieces.texts)
        self.uncovered = float(pieces.scores.min()) - UNCOVERED
        self.chunks = ChunkIds(_words, lambda words: self.best([w.encode() for w in words]))
        size = int(max(pieces.ids.max(), pieces.byte_ids.max())) + 1
        texts = [b""] * size
        for i, t in zip(pieces.ids, pieces.texts, strict=True):
            texts[i] = t
        for b, i in enumerate(pieces.byte_ids):
            texts[i] = bytes([b])
        self.lengths = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def best(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best pieces of each word: all ids in one array, and the number of ids of each word."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        parts: list[np.ndarray] = []
        counts = np.zeros(len(words), np.int64)
        k = 0
        while k < len(order):
            # Words of like length share a table; long ones get a small table of their own.
            some = order[k : k + _WORDS_AT_ONCE]
            longest = 2 * sizes[some[0]] + 8
            some = some[: max(1, min(np.searchsorted(sizes[some], longest), _PLACES_AT_ONCE // longest))]
            ids, counts[some] = self._viterbi([words[i] for i in some])
            parts.append(ids)
            k += len(some)
        ids, in_order = np.concatenate(parts), counts[order]
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(in_order) - in_order
        return ids[spread(starts, counts)], counts

    def _viterbi(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        trie, n, longest = self.trie, len(words), max(map(len, words))
        text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8).reshape(n, longest)
        size = np.array([len(w) for w in words])
        score = np.full((longest + 1, n), -np.inf)
        score[0] = 0
        came, piece = np.zeros((longest + 1, n), np.int32), np.zeros((longest + 1, n), np.int32)
        # Bytes of the character that starts with each byte.
        width = np.ones(256, np.int64)
        width[0xC0:0xE0], width[0xE0:0xF0], width[0xF0:] = 2, 3, 4

        def reach(rows: np.ndarray, start: int, end: np.ndarray | int, total: np.ndarray, number: np.ndarray | int) -> None:
            better = total > score[end, rows]
            rows, end = rows[better], end[better] if isinstance(end, np.ndarray) else end
            score[end, rows], came[end, rows] = total[better], start
            piece[end, rows] = number[better] if isinstance(number, np.ndarray) else number

        for i in range(longest):
            rows = np.flatnonzero((size > i) & (score[i] > -np.inf))
            if not len(rows):
                continue
            reach(rows, i, np.minimum(i + width[text[rows, i]], size[rows]), score[i, rows] + self.uncovered, -1)
            state = np.zeros(len(rows), np.int64)
            for j in range(i, longest):
                following = trie.base[state] + text[rows, j].astype(np.int64)
                on = (trie.check[following] == state) & (size[rows] > j) & (following > 0)
                rows, state = rows[on], following[on]
                if not len(rows):
                    break
                number = trie.value[state]
                whole = number >= 0
                if whole.any():
                    reach(rows[whole], i, j + 1, score[i, rows[whole]] + self.pieces.scores[number[whole]], number[whole])
        # Back from the ends: mark where pieces end, then read them off in order.
        at, rows = size.copy(), np.flatnonzero(size > 0)
        found = np.full((n, longest), -1, np.int32)
        while len(rows):
            end = at[rows]
            start, number = came[end, rows], piece[end, rows]
            covered = number >= 0
            found[rows[covered], start[covered]] = self.pieces.ids[number[covered]]
            for k in range(4):
                raw = ~covered & (start + k < end)
                found[rows[raw], start[raw] + k] = self.pieces.byte_ids[text[rows[raw], start[raw] + k]]
            at[rows] = start
            rows = rows[start > 0]
        used = found >= 0
        return found[used], used.sum(axis=1)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: all ids in one array, and each text's number of ids."""
        return self.chunks.of(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ``ids``."""
        return self.bytes[spread(self.starts[ids], self.lengths[ids])].tobytes()[1:]


#: The model of a worker's latest job, which remembers the words of earlier tasks.
_MODELS: dict[str, Unigram] = {}


def encoded(spark: SparkSession, text: Column, pieces: Pieces) -> Column:
    """A struct of each whole text's ``ids`` and ``lossless``: whether decoding them gives back the text.

    NULL and empty texts have no ids.
    """
    shared = spark.sparkContext.broadcast((pieces, DoubleArray.of(pieces.texts)))

    key = uuid.uuid4().hex

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _MODELS:
            _MODELS.clear()
            _MODELS[key] = Unigram(*shared.value)
        model = _MODELS[key]
        for texts in batches:
            given = iter(texts)
            for together, counts in model.encode(texts):
                edges = np.concatenate([[0], np.cumsum(counts)])
                each = (together[a:b] for a, b in zip(edges, edges[1:]))
                lossless = [model.decode(own) == (next(given).as_py() or "").encode() for own in each]
                ids = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(together, pa.int32()))
                yield pa.StructArray.from_arrays([ids, pa.array(lossless, pa.bool_())], names=["ids", "lossless"])

    of.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(of, "ids array<int>, lossless boolean")(text)
