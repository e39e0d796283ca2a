"""Removing passages that earlier documents already hold, byte for byte.

Every 50-byte string of the corpus that also starts in an earlier document is
removed. Equal strings are found by sorting suffixes with a difference cover
(positions 1 and 2 of every 3): triples of the sampled suffixes are sorted and
named, the names are sorted the same way until none repeats, the other suffixes
are merged in, and neighbours are compared by their first 50 bytes.

Suffixes are dealt out by the smallest hash among the 20-byte strings of each
50 bytes, so equal strings meet in one task. Most text repeats nowhere: a first
pass finds the hashes that occur in several documents, and only text around
those is sorted. Shorter strings would often be common phrases, of which a
larger corpus repeats ever more without repeating 50 bytes. Text that is alone
with a hash, however many documents hold it, needs no sorting either.

A passage that many documents share, each with other text around it, makes a
large group of strings with one smallest hash. Such groups are split: each
string goes by a hash of all its 50 bytes, and of the documents that a task
reads together only the first still has to be compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.chunk_ids import spread
from storelens.llm.storage import saved

LENGTH, GRAM = 50, 20
#: Bits of the filter of repeated hashes; it is sent to every executor. When full it only lets more text through.
MOST_BITS = 2**28
#: Bytes of text that one sort takes, unless a single group of strings is larger.
SORT_BYTES = 2**20
#: Groups that may have more bytes are split, so that the names of a sort fit 21 bits.
GROUP_BYTES = 2**21
#: Sizes of groups are counted in steps of so many bytes.
_STEP = 128
#: Strings of split groups that are compared at a time.
_STRINGS = 2**16
_READ_BYTES = 4_000_000
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_NONE = _U(2**64 - 1)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes.

    At most 2^21 symbols, each from 1 to 2^21 - 1.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.uint64), np.zeros(4, np.uint64)])
    # Sampled suffixes; one past the end keeps those of remainder 1 apart from those of remainder 2.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triple = s[sample] << _U(42) | s[sample + 1] << _U(21) | s[sample + 2]
    order = np.argsort(triple)
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], np.diff(triple[order]) != 0]))
    if names.max() < len(sample):
        order = suffix_order(names)
        names[order] = np.arange(1, len(order) + 1)
    sampled = sample[order]
    rank = np.zeros(n + 4, np.uint64)
    rank[sample] = names.astype(np.uint64)
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    after_one = lambda i: s[i] << _U(22) | rank[i + 1]
    after_two = lambda i: s[i] << _U(43) | s[i + 1] << _U(22) | rank[i + 2]
    rest = rest[np.argsort(after_one(rest))]
    # Merge: how many sampled suffixes of each kind come before each of the rest.
    before = np.searchsorted(after_one(sampled[sampled % 3 == 1]), after_one(rest))
    before += np.searchsorted(after_two(sampled[sampled % 3 == 2]), after_two(rest))
    out = np.full(n, -1, np.int64)
    out[np.arange(len(rest)) + before] = rest
    out[out < 0] = sampled
    return out


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position, as far as there are so many."""
    power = lambda k: _U(pow(_BASE, k, 2**64))
    one = (data.astype(np.uint64) + _U(1)) * _U(0xD6E8FEB86659FD93)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    eight = four[:-4] * power(4) + four[4:]
    sixteen = eight[:-8] * power(8) + eight[8:]
    h = sixteen[:-4] * power(4) + four[16:]
    h ^= h >> _U(32)
    h *= _U(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U(29))


def _groups(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring LENGTH-byte strings with the same smallest hash: hash, first start, strings, document."""
    if len(data) < LENGTH:
        return np.empty(0, _U), *(np.empty(0, np.int64) for _ in range(3))
    least = _grams(data)
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    last = LENGTH - GRAM + 1 - 16
    least = np.minimum(least[:-last], least[last:])  # of the LENGTH - GRAM + 1 hashes from each position
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(least)]
    inside = np.arange(len(least)) + LENGTH <= ends[document]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    first, size = edges[:-1], np.diff(edges)
    kept = inside[first]
    return least[first[kept]], first[kept], size[kept], document[first[kept]]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some documents at a time: identifiers, all bytes, and where each document ends."""
    for batch in batches:
        ids, texts = batch.column("id").to_numpy(zero_copy_only=False), batch.column("text").cast(pa.large_binary())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(at, at[first] + _READ_BYTES, "right")) - 1)
            yield ids[first:last], data[at[first] : at[last]], at[first + 1 : last + 1] - at[first]
            first = last


def _keys(h: np.ndarray, tasks: int) -> np.ndarray:
    """What hashes are counted by: their task, then 32 of their bits. Clashes only let more text through."""
    # Smallest hashes are small, so tasks are set by a second hash.
    return ((h * _U(_BASE)) >> _U(33)) % _U(tasks) << _U(32) | h & _U(2**32 - 1)


def _hashes(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Each document's hashes, packed by the task that counts them; ``more`` has a hash again for every further _STEP bytes of its text."""
    for _, data, ends in _read(batches):
        h, _, size, document = _groups(data, ends)
        key = _keys(h, tasks)
        order = np.argsort(key, kind="stable")  # documents stay in order
        key, document, length = key[order], document[order], size[order] + LENGTH - 1
        once = np.ones(len(key), bool)
        once[1:] = (key[1:] != key[:-1]) | (document[1:] != document[:-1])
        key = key[once]
        more = np.repeat(key, np.add.reduceat(length, np.flatnonzero(once)) // _STEP) if len(key) else key
        packed = [_packed(x, tasks) for x in (key, more)]
        yield pa.RecordBatch.from_arrays([pa.array(range(tasks), pa.int32()), *packed], names=["task", "hashes", "more"])


def _packed(key: np.ndarray, tasks: int) -> pa.Array:
    edges, bits = np.searchsorted(key, np.arange(tasks + 1).astype(np.uint64) << _U(32)), key.astype(np.uint32)
    return pa.array([bits[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())


def _repeated(batches: Iterator[pa.RecordBatch], group_bytes: int) -> Iterator[pa.RecordBatch]:
    """The keys of hashes that may be in several documents or whose text may be over ``group_bytes``, which makes them large."""
    task, held, more = 0, [np.empty(0, np.uint32)], [np.empty(0, np.uint32)]
    for batch in batches:
        if batch.num_rows:
            task = batch.column("task")[0].as_py()
        for column, to in (("hashes", held), ("more", more)):
            to.extend(np.frombuffer(x, np.uint32) for x in batch.column(column).to_pylist())
    bits = np.sort(np.concatenate(held))
    edges = np.flatnonzero(np.concatenate([[True], bits[1:] != bits[:-1], [True]])) if len(bits) else np.zeros(1, np.int64)
    bits, steps = bits[edges[:-1]], np.diff(edges)
    again = steps > 1
    further, times = np.unique(np.concatenate(more), return_counts=True)
    steps[np.searchsorted(bits, further)] += times
    large = steps * _STEP > group_bytes
    kept = again | large
    yield pa.RecordBatch.from_arrays([pa.array(bits[kept].astype(np.int64) | task << 32), pa.array(large[kept])], names=["hash", "large"])


def _in_filter(h: np.ndarray, words: np.ndarray) -> np.ndarray:
    hit = np.ones(len(h), bool)
    for shift in (0, 32):
        bit = (h * _U(_BASE) >> _U(shift)) % _U(64 * len(words))
        hit &= (words[(bit >> _U(6)).astype(np.int64)] >> (bit & _U(63)) & _U(1)).astype(bool)
    return hit


def _filter(repeated: DataFrame) -> np.ndarray:
    """A Bloom filter of the repeated hashes, put together by Spark: at most MOST_BITS bits."""
    n_words = int(min(MOST_BITS, max(64, 16 * repeated.count())) // 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(n_words, _U)
        for batch in batches:
            h = batch.column("hash").to_numpy().view(np.uint64)
            for shift in (0, 32):
                bit = (h * _U(_BASE) >> _U(shift)) % _U(64 * n_words)
                np.bitwise_or.at(words, (bit >> _U(6)).astype(np.int64), _U(1) << (bit & _U(63)))
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], names=["word", "bits"])

    found = repeated.mapInArrow(set_bits, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_words, _U)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def _rows(h: np.ndarray, id: np.ndarray, start: np.ndarray, known: np.ndarray, length: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    texts = pa.BinaryArray.from_buffers(pa.binary(), len(h), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    numbers = [pa.array(h.view(np.int64)), pa.array(id), pa.array(start.astype(np.int32)), pa.array(known.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*numbers, texts], names=["hash", "id", "start", "known", "text"])


def _stretches(batches: Iterator[pa.RecordBatch], shared, tasks: int) -> Iterator[pa.RecordBatch]:
    """The text of every run of strings whose hash may be repeated.

    Large groups come as single strings. Where ``known`` isn't 0, an earlier
    document is already known to hold so many strings from ``start``.
    """
    words, large = shared.value
    for ids, data, ends in _read(batches):
        h, first, size, document = _groups(data, ends)
        key = _keys(h, tasks)
        hit = _in_filter(key, words)
        h, key, first, size, document = h[hit], key[hit], first[hit], size[hit], document[hit]
        id, begin = ids[document].astype(np.int64), (ends - np.diff(ends, prepend=0))[document]
        split = np.isin(key, large)
        if split.any():
            yield from _single_strings(data, first[split], size[split], id[split], begin[split])
            h, first, size, id, begin = (x[~split] for x in (h, first, size, id, begin))
        length = size + LENGTH - 1
        yield _rows(h, id, first - begin, np.zeros(len(h)), length, data[spread(first, length)])


def _single_strings(data: np.ndarray, first: np.ndarray, size: np.ndarray, id: np.ndarray, begin: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``_stretches`` for runs of large groups, whose documents begin at ``begin``."""
    at, run = spread(first, size), np.repeat(np.arange(len(size)), size)
    for k in range(0, len(at), _STRINGS):
        own, start = run[k : k + _STRINGS], at[k : k + _STRINGS]
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[start]
        which = pa.Array.from_buffers(pa.binary(LENGTH), len(start), [None, pa.py_buffer(strings)]).dictionary_encode().indices.to_numpy()
        least = np.full(which.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, id[own])
        known = least[which] < id[own]
        a, b = _marked(known, own)
        yield _rows(id[own[a]], id[own[a]], start[a] - begin[own[a]], b - a + 1, np.zeros(len(a), np.int64), data[:0])
        own, start, strings = own[~known], start[~known], strings[~known].ravel()
        if len(own):
            grams, place, h = _grams(strings), LENGTH * np.arange(len(own)), _U(0)
            for shift in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
                h = (h ^ grams[place + shift]) * _U(_BASE)
            yield _rows(h, id[own], start - begin[own], np.zeros(len(own)), np.full(len(own), LENGTH), strings)


def _marked(marks: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of neighbouring marks in the same row."""
    edge = np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8))
    turns = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.empty(0, bool)
    return np.flatnonzero(marks & (turns | (edge[:-1] == 1))), np.flatnonzero(marks & (np.append(turns[1:], True) | (edge[1:] == -1)))


def _first_documents(data: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For every LENGTH-byte string of texts that lie one after the other in ``data``: the least of ``first`` among the texts that hold it."""
    order = suffix_order(data.astype(np.int64) + 1)
    owner = np.repeat(np.arange(len(size)), size)
    ends = np.cumsum(size)
    order = order[order + LENGTH <= ends[owner[order]]]
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data), _U)
    for k in range(8):
        eight = eight << _U(8) | padded[k : k + len(data)]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        column = eight[order + k]
        new[1:] |= column[1:] != column[:-1]
    groups = np.flatnonzero(new)
    least = np.minimum.reduceat(first[owner[order]], groups)
    out = np.zeros(len(data), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
    return out


def _as_spans(id: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(id), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["id", "start", "end"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed bytes (id, start, end) of each stretch; equal strings are in the same task, sorted by hash."""
    held, size = [], 0
    for batch in batches:
        known = batch.column("known").to_numpy()
        if known.any():
            id, start = (batch.column(c).to_numpy()[known > 0] for c in ("id", "start"))
            yield _as_spans(id, start, start + known[known > 0] + LENGTH - 1)
            batch = batch.filter(pa.array(known == 0))
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.column("text").nbytes
        h = batch.column("hash").to_numpy()
        cut = int(np.searchsorted(h, h[-1]))  # strings of the last hash may go on in the next batch
        if size > 8 * SORT_BYTES and cut:
            yield from _compared(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
            held, size = [batch.slice(cut)], 0
    if held:
        yield from _compared(pa.Table.from_batches(held))


def _compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """``_spans`` of groups of whole hashes; only groups of different texts are sorted, about SORT_BYTES at a time."""
    texts = table["text"].combine_chunks()
    texts = (texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts).dictionary_encode()
    which, distinct = texts.indices.to_numpy(), texts.dictionary  # in order of appearance, so sorted by hash
    h, id, start = (table[c].to_numpy() for c in ("hash", "id", "start"))
    size, first, group = pa.compute.binary_length(distinct).to_numpy().astype(np.int64), np.full(len(distinct), np.iinfo(np.int64).max), np.empty(len(distinct), np.int64)
    np.minimum.at(first, which, id)
    group[which] = h
    new = np.concatenate([[True], group[1:] != group[:-1], [True]])
    sorts = ~(new[:-1] & new[1:])
    gone = ~sorts[which] & (first[which] < id)
    yield _as_spans(id[gone], start[gone], start[gone] + size[which[gone]])

    left = sorts[which]
    which, h, id, start = (np.cumsum(sorts) - 1)[which[left]], h[left], id[left], start[left]
    size, first, group = size[sorts], first[sorts], group[sorts]
    data = np.frombuffer(b"".join(distinct.filter(pa.array(sorts)).to_pylist()), np.uint8)
    edges, rows = (np.append(np.flatnonzero(np.diff(x, prepend=x[:1] - 1)), len(x)) for x in (group, h))
    at = np.concatenate([[0], np.cumsum(size)])
    k = 0
    while k < len(edges) - 1:
        last = max(k + 1, int(np.searchsorted(at[edges], at[edges[k]] + SORT_BYTES, "right")) - 1)
        a, b, own = edges[k], edges[last], slice(rows[k], rows[last])
        least = _first_documents(data[at[a] : at[b]], size[a:b], first[a:b])
        count = size[which[own]] - LENGTH + 1
        row = np.repeat(np.arange(len(count)), count)
        removed = least[spread(at[which[own]] - at[a], count)] < id[own][row]
        begin, end = _marked(removed, row)  # neighbouring removed strings of a row make one span
        shift = start[own][row[begin]] - (np.cumsum(count) - count)[row[begin]]
        yield _as_spans(id[own][row[begin]], shift + begin, shift + end + LENGTH)
        k = last


def repeated_spans(docs: DataFrame, text: str = "text", id: str = "doc_id", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Bytes that documents with smaller identifiers also hold: id, start and end (exclusive); spans may overlap.

    Groups of strings that may have more than ``group_bytes`` are split, which doesn't change the result.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    hashes = rows.mapInArrow(partial(_hashes, tasks=tasks), "task int, hashes binary, more binary").repartitionById(tasks, "task")
    repeated = saved(hashes.mapInArrow(partial(_repeated, group_bytes=group_bytes), "hash bigint, large boolean"), "repeated")
    large = repeated.where("large").select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast((_filter(repeated.select("hash")), large))
    stretches = rows.mapInArrow(partial(_stretches, shared=shared, tasks=tasks), "hash bigint, id bigint, start int, known int, text binary")
    return stretches.repartition("hash").sortWithinPartitions("hash").mapInArrow(_spans, "id bigint, start int, end int")


def without_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Each document's text without the passages that earlier documents hold.

    Returns id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept,
    the remaining bytes. NULL texts are empty; texts under 50 bytes and rows
    without identifier stay whole. Identifiers name one text each; repeated
    rows stay and don't remove each other. An empty table gives no rows.
    """
    spans = repeated_spans(docs, text, id).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(spans, "id", "left")

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = text.encode()
            depth = np.zeros(len(data) + 1, np.int64)
            if own is not None and len(own):
                bounds = np.array([(s["start"], s["end"]) for s in own])
                depth += np.bincount(bounds[:, 0], minlength=len(depth)) - np.bincount(bounds[:, 1], minlength=len(depth))
            gone = np.cumsum(depth)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cut.__annotations__ = {"texts": pd.Series, "spans": pd.Series, "return": pd.DataFrame}
    kept = F.pandas_udf(cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")("text", "spans")
    return rows.select("id", kept.alias("k")).select("id", "k.*")
