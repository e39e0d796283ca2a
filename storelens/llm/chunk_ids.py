"""Token ids of texts whose chunks are encoded independently.

Words repeat, so each distinct chunk is encoded once and its ids are looked up
from then on; whole texts are put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class ChunkIds:
    """Encodes texts chunk by chunk.

    ``cut`` turns an array of texts into lists of chunks; ``encode`` turns new
    chunks into their ids (all in one array) and the number of ids of each.
    ``at_once`` bytes of text are put together at a time; a longer text is
    taken alone. ``remembered`` distinct chunks take about 80 MB for each
    300,000; beyond them, the memory starts afresh.
    """

    def __init__(
        self, cut: Callable[[pa.Array], pa.Array], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        at_once: int = 1_000_000, remembered: int = 300_000,
    ):
        self.cut, self.encode, self.at_once, self.remembered = cut, encode, at_once, remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _known(self, chunks: list[str]) -> np.ndarray:
        """The numbers of ``chunks``, which are distinct; new ones are encoded."""
        if len(self.numbers) > self.remembered:
            self._forget()
        new = [c for c in chunks if c not in self.numbers]
        if new:
            ids, lengths = self.encode(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))

    def _coded(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: numbers of their distinct chunks, each chunk's place among those, chunks per text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        size = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(size, size[first] + self.at_once, "right")) - 1)
            lists = self.cut(texts.slice(first, last - first))
            distinct = lists.flatten().dictionary_encode()
            places = distinct.indices.to_numpy(zero_copy_only=False)
            yield self._known(distinct.dictionary.to_pylist()), places, lists.value_lengths().to_numpy(zero_copy_only=False)
            first = last

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time: all ids in one array, and each text's number of ids."""
        for numbers, places, counts in self._coded(texts):
            lengths = self.lengths[numbers][places]
            ids = self.ids[spread(self.starts[numbers][places], lengths)]
            before = np.concatenate([[0], np.cumsum(lengths)])
            yield ids, np.diff(before[np.concatenate([[0], np.cumsum(counts)])])
