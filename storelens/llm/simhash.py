"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits. Two fingerprints that differ in at most d bits are
cut into eight segments laid out in a ring. By the pigeonring principle there
is a segment from which every chain of l consecutive segments differs in at
most l * d / 8 bits in total. For d = 3 that means: two segments are equal,
and of the three after them at most one differs. Fingerprints are brought
together by those equal segments (32 of 64 bits), chains that leave their
budgets are pruned, and what remains gets the full Hamming check.

Only distinct fingerprints are compared. Each bucket yields links that connect
its neighbours, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.storage import saved

BITS, SEGMENTS, SEED = 64, 8, 42
WIDTH = BITS // SEGMENTS
#: Fingerprints of a bucket that are compared with each other at once.
BLOCK = 1024
_SHINGLES_AT_ONCE = 1_000_000
NO_ID = 2**62


def _shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every word shingle; words are split at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(s, SEED) for s in joined), np.uint64)


def _majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fingerprint of each document: bits set in over half of its ``counts`` hashes."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n, ends = counts[full], np.cumsum(counts[full])
    # Eight one-byte counters are summed in one 64-bit addition, for at most 255 hashes at a time.
    parts = -(-n // 255)
    first_part = np.cumsum(parts) - parts
    starts = np.repeat(ends - n, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first_part, parts))
    ones = np.uint64(0x0101010101010101)
    for k in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(k)) & ones, starts)
        counters = packed.view(np.uint8).reshape(-1, 8).astype(np.int64)
        total = np.add.reduceat(counters, first_part, axis=0)
        for byte in range(8):
            out[full] |= (2 * total[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def _fingerprints(texts: pd.Series, shingle: int) -> np.ndarray:
    done, hashes, held = [], [], 0
    for text in texts:
        hashes.append(_shingle_hashes(text, shingle))
        held += len(hashes[-1])
        if held > _SHINGLES_AT_ONCE:
            done.append(_majorities(np.concatenate(hashes), np.array([len(h) for h in hashes])))
            hashes, held = [], 0
    if hashes:
        done.append(_majorities(np.concatenate(hashes), np.array([len(h) for h in hashes])))
    return np.concatenate(done) if done else np.empty(0, np.uint64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of ``text`` as a bigint (two's complement).

    Every shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; NULL, empty and blank texts give 0.
    """

    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(_fingerprints(batch, shingle).view(np.int64))

    of.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of, "bigint")(text)


def _budget(length: int, distance: int) -> int:
    return length * distance // SEGMENTS


def chain_masks(distance: int) -> list[tuple[int, int]]:
    """(first segment, mask) of the segments that are equal in some chain within its budgets.

    The chain is as long as its budget stays at one differing bit, so at most
    one of the segments after the equal ones differs.
    """
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {SEGMENTS - 1}")
    equal = max(n for n in range(SEGMENTS + 1) if _budget(n, distance) == 0)
    chain = max(n for n in range(SEGMENTS + 1) if _budget(n, distance) <= 1)
    if equal == SEGMENTS:
        return [(0, (1 << BITS) - 1)]
    masks = []
    for start in range(SEGMENTS):
        for left_out in range(equal, chain):
            kept = [(start + i) % SEGMENTS for i in range(chain) if i != left_out]
            masks.append((start, sum(((1 << WIDTH) - 1) << (WIDTH * s) for s in kept)))
    return masks


def _near(a: np.ndarray, b: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Which pairs keep the budgets of every chain from ``start``; the whole ring is the Hamming check."""
    differing = a ^ b
    total, near = np.zeros(differing.shape, np.uint8), np.ones(differing.shape, bool)
    for length in range(1, SEGMENTS + 1):
        shift = np.uint64(WIDTH * ((start + length - 1) % SEGMENTS))
        total += np.bitwise_count((differing >> shift) & np.uint64((1 << WIDTH) - 1))
        near &= total <= _budget(length, distance)
    return near


def _forest(prints: np.ndarray, nodes: np.ndarray, start: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the neighbours among a bucket's fingerprints, one for each node at most."""
    n = len(prints)
    i, j = [], []
    for k in range(0, n, BLOCK):
        rows, columns = np.nonzero(_near(prints[k : k + BLOCK, None], prints[None, k:], start, distance))
        upper = rows < columns
        i.append(rows[upper] + k)
        j.append(columns[upper] + k)
    i, j, root = np.concatenate(i), np.concatenate(j), np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, root[i], low)
        np.minimum.at(after, root[j], low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    linked = root != np.arange(n)
    return nodes[linked], nodes[root[linked]]


def _split(prints: np.ndarray, free: list[int], distance: int) -> Iterator[np.ndarray]:
    """Smaller buckets that still bring all neighbours together.

    The bits that a large bucket leaves free are dealt into distance + 1
    parts; neighbours are equal in one of them.
    """
    if len(prints) <= 4 * BLOCK or len(free) <= distance + 1:
        yield np.arange(len(prints))
        return
    for part in range(distance + 1):
        own = free[part :: distance + 1]
        key = prints & np.uint64(sum(1 << b for b in own))
        order = np.argsort(key, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            if len(group) > 1:
                rest = [b for b in free if b not in own]
                yield from (group[x] for x in _split(prints[group], rest, distance))


def _bucket_links(batches: Iterator[pa.RecordBatch], masks: list[tuple[int, int]], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (mask, key); the rows arrive sorted by them."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        change = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
        edges = np.concatenate([[0], change, [rows.shape[1]]])
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for k in np.flatnonzero(np.diff(edges) > 1):
            mask_no, _, prints, nodes = rows[:, edges[k] : edges[k + 1]]
            start, mask = masks[mask_no[0]]
            prints = prints.view(np.uint64)
            free = [b for b in range(BITS) if not mask >> b & 1]
            found += [_forest(prints[g], nodes[g], start, distance) for g in _split(prints, free, distance)]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64, copy=False) for c in batch.columns])
        last = int(np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))[-1:].sum() + 1)
        same = bool((rows[:2, 0] == rows[:2, -1]).all())
        if same and held and (held[-1][:2, -1] == rows[:2, 0]).all():
            held.append(rows)
            continue
        cut = 0 if same else last
        if held or cut:
            yield from links(np.concatenate([*held, rows[:, :cut]], axis=1))
        held = [rows[:, cut:]]
    if held:
        yield from links(np.concatenate(held, axis=1))


def links_within(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per distinct fingerprint: ``fingerprint`` and
    ``node`` (bigint). Nodes that are near each other end up connected, over
    other near nodes if not by a link of their own.
    """
    masks = chain_masks(distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for _, m in masks]
    keys = F.explode(F.array(*(F.struct(F.lit(k).alias("mask_no"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed))))
    rows = prints.select(keys.alias("k"), "fingerprint", "node").select("k.mask_no", "k.key", "fingerprint", "node")
    return (
        rows.repartition("mask_no", "key")
        .sortWithinPartitions("mask_no", "key")
        .mapInArrow(partial(_bucket_links, masks=masks, distance=distance), "a bigint, b bigint")
        .distinct()
    )


def near_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """The group of near-duplicates of every document: id, fingerprint, component.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; a component is named by its smallest identifier. Each
    row of ``docs`` gives one row. Texts without words have fingerprint 0 and
    link like others. Rows without an identifier get their group's component,
    or NULL where no row of the group has one. Repeated rows stay. Other
    columns of ``docs`` don't matter; an empty table gives no rows.
    """
    rows = saved(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("node")), "prints")
    # A fingerprint that only rows without identifier have gets a number above all identifiers: it links, but names no group.
    stand_in = F.shiftrightunsigned(F.xxhash64("fingerprint"), 2) + F.lit(NO_ID)
    named = prints.select("fingerprint", F.coalesce("node", stand_in).alias("node"))
    components = connected_components(links_within(named, distance))
    groups = named.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = groups.select("fingerprint", F.when(F.col("component") < NO_ID, F.col("component")).alias("component"))
    return rows.join(groups, "fingerprint").select("id", "fingerprint", "component")


def drop_near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the smallest identifier stays. Rows without identifier
    and rows that share the staying document's identifier stay as well.
    """
    groups = near_groups(docs, text, id, shingle, distance)
    dropped = groups.where("id != component").select(F.col("id").alias("__dropped")).distinct()
    return docs.join(dropped, docs[id] == dropped["__dropped"], "left_anti")
