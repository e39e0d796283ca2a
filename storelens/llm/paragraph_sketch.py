"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A sketch has a fixed number of cells, each with a count, the XOR of the
paragraph digests in it and the XOR of their checks; every digest lies in
three cells. Subtracting the sketches of two versions cancels what they
share. Peeling then takes out digests that are alone in a cell until nothing
is left, which recovers the paragraphs that differ. Where that fails, because
too many differ, both versions get larger sketches and the step is repeated.

A paragraph here is a line, or a sentence of a line, so that documents on one
line can also be compared in part. Long ones are cut further where their own
bytes say so, not at fixed distances: text without line breaks or sentence ends
keeps the digests of its unchanged parts wherever an edit moves them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.llm.chunk_ids import spread

#: Cells in each of a sketch's three parts, at first; each retry has four times as many.
PART = 10
#: Paragraphs of so many bytes are cut further.
LONG = 100
#: A cut follows the CUT_BYTES bytes with the least hash of every CUT_AMONG neighbours, a power of two.
CUT_BYTES, CUT_AMONG = 8, 64
_READ_BYTES = 250_000
#: Pairs of versions whose sketches are in memory together.
_PAIRS = 500
_U = np.uint64


def _cuts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the long paragraphs with these starts and sizes are cut."""
    held = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, CUT_BYTES)).view("<u8").ravel()
    least = (held * _U(0x9E3779B97F4A7C15) & _U(0xFFFFFFFF00000000)) | np.arange(len(held), dtype=_U)
    step = 1
    while step < CUT_AMONG:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    chosen = least[spread(starts, sizes - CUT_BYTES - CUT_AMONG + 2)]
    return (chosen & _U(0xFFFFFFFF)).astype(np.int64) + CUT_BYTES


def _pieces(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every paragraph in ``data``, the UTF-8 texts that begin at ``begins``."""
    n = len(data)
    first = np.zeros(n + 1, bool)
    first[begins] = True
    first = first[:n]
    # Line breaks separate, and so do blanks after the end of a sentence.
    blank = (data == ord(" ")) | (data == ord("\t"))
    run = blank & (first | ~np.concatenate([[False], blank[:-1]]))
    stop = np.concatenate([[False], np.isin(data[:-1], list(b".!?"))]) & ~first
    between = data == ord("\n")
    between[blank] = stop[run][np.cumsum(run)[blank] - 1]
    start = ~between & (first | np.concatenate([[True], between[:-1]]))

    def bounds() -> tuple[np.ndarray, np.ndarray]:
        return np.flatnonzero(start), np.flatnonzero(~between & np.append(between[1:] | start[1:], True)) + 1

    starts, ends = bounds()
    long = ends - starts >= LONG
    if long.any():
        cut = np.zeros(n + 1, bool)
        cut[_cuts(data, starts[long], (ends - starts)[long])] = True
        start |= cut[:n] & ~between
        starts, ends = bounds()
    return starts, ends


def _digests(texts: pa.Array) -> pa.Array:
    """The digests of each text's paragraphs."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    if not len(texts):
        return pa.array([], pa.list_(pa.int64()))
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    digests, counts, first = [], [], 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + _READ_BYTES, "right")) - 1)
        data, edges = everything[at[first] : at[last]], at[first : last + 1] - at[first]
        if len(data):
            starts, ends = _pieces(data, edges[:-1])
            raw, pieces = data.tobytes(), np.empty(len(starts), object)
            pieces[:] = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            digests.append(pd.util.hash_array(pieces, categorize=False).view(np.int64))
            counts.append(np.diff(np.searchsorted(starts, edges)))
        else:
            counts.append(np.zeros(last - first, np.int64))
        first = last
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *digests])))


def paragraphs(text: Column) -> Column:
    """The 64-bit digests of a text's paragraphs, in order; none for NULL and empty texts."""

    def of(texts: pa.Array) -> pa.Array:
        return _digests(texts)

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "array<bigint>")(text)


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = x + _U(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _as_sets(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(document number, digest) of every paragraph; repeats get digests of their own."""
    held = [np.asarray(x if x is not None else [], np.int64) for x in lists]
    owner = np.repeat(np.arange(len(held)), [len(h) for h in held])
    digest = np.concatenate(held).view(np.uint64) if held else np.empty(0, np.uint64)
    order = np.lexsort((digest, owner))
    owner, digest = owner[order], digest[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
    at = np.arange(len(owner))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return owner, np.where(repeat > 0, _mixed(digest + repeat.astype(np.uint64), 7), digest)


class Sketches:
    """Sketches of ``n`` documents with three parts of ``part`` cells each."""

    def __init__(self, n: int, part: int):
        self.n, self.part = n, part
        self.count, self.digest, self.check = np.zeros(3 * part * n, np.int64), np.zeros(3 * part * n, _U), np.zeros(3 * part * n, _U)

    def cells(self, owner: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """The three cells of each digest; they depend on the sketch's size."""
        of = [_mixed(digest, 31 * self.part + k) % _U(self.part) for k in range(3)]
        return np.stack([3 * self.part * owner + k * self.part + h.astype(np.int64) for k, h in enumerate(of)])

    def add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray | int) -> None:
        check = _mixed(digest, 1)
        for cells in self.cells(owner, digest):
            np.add.at(self.count, cells, sign)
            np.bitwise_xor.at(self.digest, cells, digest)
            np.bitwise_xor.at(self.check, cells, check)

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.n, self.part)
        out.count, out.digest, out.check = self.count - other.count, self.digest ^ other.digest, self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, digest, sign) of what is left in the cells, and which documents were peeled completely."""
        found = []
        at = np.arange(len(self.count))
        while len(at):
            alone = at[(np.abs(self.count[at]) == 1) & (_mixed(self.digest[at], 1) == self.check[at])]
            if not len(alone):
                break
            owner, digest, sign = alone // (3 * self.part), self.digest[alone], self.count[alone]
            order = np.lexsort((digest, owner))
            owner, digest, sign = owner[order], digest[order], sign[order]
            once = np.ones(len(order), bool)
            once[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
            owner, digest, sign = owner[once], digest[once], sign[once]
            found.append((owner, digest, sign))
            self.add(owner, digest, -sign)
            at = self.cells(owner, digest).ravel()
        empty = ((self.count == 0) & (self.digest == 0) & (self.check == 0)).reshape(self.n, -1).all(axis=1)
        if not found:
            return np.empty(0, np.int64), np.empty(0, _U), np.empty(0, np.int64), empty
        return *(np.concatenate(x) for x in zip(*found, strict=True)), empty


def _sketched(owner: np.ndarray, digest: np.ndarray, n: int, part: int) -> Sketches:
    out = Sketches(n, part)
    out.add(owner, digest, 1)
    return out


def differences(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    """What peeling recovers for each pair of digest lists: removed, added, likeness and cells used."""
    n = len(old)
    removed, added, cells = [None] * n, [None] * n, np.zeros(n, np.int64)
    left, part = np.arange(n), PART
    sets = [_as_sets(lists) for lists in (old, new)]
    while len(left):
        before, after = (_sketched(*own, len(left), part) for own in sets)
        owner, digest, sign, done = before.minus(after).peel()
        order = np.argsort(owner, kind="stable")
        digest, sign = digest[order].view(np.int64), sign[order]
        edges = np.searchsorted(owner[order], np.arange(len(left) + 1))
        for k in np.flatnonzero(done):
            d, s = digest[edges[k] : edges[k + 1]], sign[edges[k] : edges[k + 1]]
            removed[left[k]], added[left[k]], cells[left[k]] = d[s > 0], d[s < 0], 3 * part
        place = np.cumsum(~done) - 1
        sets = [(place[owner[~done[owner]]], digest[~done[owner]]) for owner, digest in sets]
        left, part = left[~done], 4 * part
    size = lambda lists: np.fromiter((0 if x is None else len(x) for x in lists), np.int64, n)
    common = size(old) - size(removed)
    union = size(old) + size(new) - common
    return pd.DataFrame({"removed": removed, "added": added, "likeness": np.where(union > 0, common / np.maximum(union, 1), 1.0), "cells": cells})


def difference(old: Column, new: Column) -> Column:
    """How two versions differ, from their paragraph digests.

    A struct: ``removed`` and ``added`` digests, ``likeness`` (shared
    paragraphs among all, 0 to 1; two empty texts are alike) and ``cells``,
    the size of the sketch that could be peeled. A paragraph that occurs
    several times counts as often.
    """

    def of(old: pd.Series, new: pd.Series) -> pd.DataFrame:
        parts = range(0, max(len(old), 1), _PAIRS)
        return pd.concat([differences(old.iloc[k : k + _PAIRS], new.iloc[k : k + _PAIRS]) for k in parts], ignore_index=True)

    of.__annotations__ = {"old": pd.Series, "new": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(of, "removed array<bigint>, added array<bigint>, likeness double, cells int")(old, new)


def fingerprint(digests: Column) -> Column:
    """A text's sketch of the first size, as hex; equal texts have equal fingerprints."""

    def of(lists: pd.Series) -> pd.Series:
        sketches = _sketched(*_as_sets(lists), len(lists), PART)
        cells = np.zeros(len(sketches.count), [("count", ">u2"), ("digest", ">u8"), ("check", ">u4")])
        cells["count"], cells["digest"], cells["check"] = sketches.count, sketches.digest, sketches.check & _U(0xFFFFFFFF)
        return pd.Series([own.tobytes().hex() for own in cells.reshape(sketches.n, 3 * PART)])

    of.__annotations__ = {"lists": pd.Series, "return": pd.Series}
    return F.pandas_udf(of, "string")(digests)
