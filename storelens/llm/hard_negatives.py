"""Finds hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Every vector is stored with the mean and deviation of its segments, at several
lengths. The product of two segments lies within the product of their means,
plus or minus that of their deviations, so the sums over all segments bound the
score of two vectors. Pairs whose bounds can't meet what is sought are dropped
at the longest segments; the others are refined with shorter ones, and only
what is left is scored.

Anchors are the stated queries. They are taken in blocks of bounded size, each
of which is broadcast and compared with all rows where these are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.best import FOUND, Best, merged
from storelens.llm.storage import saved

#: Components in a segment, refined from left to right.
SEGMENTS = (16, 4)
#: Anchors that are broadcast together.
ANCHORS_AT_ONCE = 50_000
#: Anchors and rows that a task compares at once.
ANCHORS, ROWS = 512, 4096
#: Scores are exact below this squared length, as sums of doubles.
LONGEST = 2.0**53
_STORED = "id bigint, label string, vector array<double>, means array<float>, deviations array<float>"


def _summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of all segments, longest first, each times the root of the segment's length."""
    parts = [vectors.reshape(len(vectors), -1, size) for size in SEGMENTS]
    means = np.concatenate([p.mean(axis=2) * np.sqrt(p.shape[2]) for p in parts], axis=1)
    deviations = np.concatenate([p.std(axis=2) * np.sqrt(p.shape[2]) for p in parts], axis=1)
    return means.astype(np.float32), deviations.astype(np.float32)


@dataclass
class Vectors:
    """Some rows with their stored summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch | pa.Table) -> Vectors:
        def matrix(name: str) -> np.ndarray:
            held = rows.column(name)
            held = held.combine_chunks() if isinstance(held, pa.ChunkedArray) else held
            return held.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) if len(rows) else np.empty((0, 0))

        ids, labels = (rows.column(c).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(c).to_numpy() for c in ("id", "label"))
        return Vectors(ids, labels.astype(str), matrix("vector"), matrix("means"), matrix("deviations"))

    def part(self, at: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.vectors[at], self.means[at], self.deviations[at])

    def levels(self) -> Iterator[slice]:
        """Where the summaries of each segment length lie."""
        first = 0
        for size in SEGMENTS:
            n = self.vectors.shape[1] // size
            yield slice(first, first + n)
            first += n


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the listed pairs of rows, from the whole table of products where many pairs are left."""
    if 16 * len(i) > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


def _within(anchors: Vectors, rows: Vectors, allowed: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of the ``allowed`` pairs whose score lies between the anchor's ``low`` and ``high``."""
    i, j = np.nonzero(allowed)
    # Bounds are single-precision sums; their error stays far below this share of the vectors' lengths.
    slack = 1e-5 * np.sqrt((anchors.vectors**2).sum(axis=1).max(initial=0) * (rows.vectors**2).sum(axis=1).max(initial=0))
    for level in anchors.levels():
        middle = _products(anchors.means[:, level], rows.means[:, level], i, j)
        spread = _products(anchors.deviations[:, level], rows.deviations[:, level], i, j) + slack
        kept = (middle + spread >= low[i]) & (middle - spread <= high[i])
        i, j = i[kept], j[kept]
    score = _products(anchors.vectors, rows.vectors, i, j).astype(np.int64)
    kept = (score >= low[i]) & (score <= high[i])
    return i[kept], j[kept], score[kept]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: Vectors) -> Iterator[tuple[int, Vectors, Vectors]]:
    for batch in batches:
        rows = Vectors.of(batch)
        for first in range(0, len(rows.ids), ROWS):
            for start in range(0, len(anchors.ids), ANCHORS):
                yield start, anchors.part(slice(start, start + ANCHORS)), rows.part(slice(first, first + ROWS))


def _positives(batches: Iterator[pa.RecordBatch], anchors: Vectors, most: int) -> Iterator[pa.RecordBatch]:
    """The highest-scoring other rows of each anchor's label."""
    best = Best(len(anchors.ids), most, least=np.iinfo(np.int64).min)
    for start, some, rows in _tiles(batches, anchors):
        allowed = (some.labels[:, None] == rows.labels) & (some.ids[:, None] != rows.ids)
        low = best.floor[start : start + len(some.ids)]
        i, j, score = _within(some, rows, allowed, low, np.full(len(low), np.inf))
        best.add(start + i, score, rows.ids[j])
    yield best.batch()


def _negatives(batches: Iterator[pa.RecordBatch], anchors: Vectors, scores: np.ndarray, most: int, shares: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The highest-scoring rows of other labels within ``shares`` percent of each positive's score.

    ``scores`` has a row for each anchor and a column for each positive; keys number its cells.
    """
    n = scores.shape[1]
    # The least and greatest whole scores within the shares; a missing positive or one below 0 leaves none.
    low, high = -(-shares[0] * scores // 100), shares[1] * scores // 100
    low[scores < 0], high[scores < 0] = 1, 0
    best = Best(scores.size, most, least=np.iinfo(np.int64).min)
    for start, some, rows in _tiles(batches, anchors):
        own = slice(start, start + len(some.ids))
        least = np.maximum(low, best.floor.reshape(low.shape))[own]
        open_ = least <= high[own]
        i, j, score = _within(
            some, rows, some.labels[:, None] != rows.labels,
            np.where(open_, least, np.inf).min(axis=1, initial=np.inf), np.where(open_, high[own], -np.inf).max(axis=1, initial=-np.inf),
        )
        for k in range(n):
            fits = (score >= least[i, k]) & (score <= high[own][i, k])
            best.add((start + i[fits]) * n + k, score[fits], rows.ids[j[fits]])
    yield best.batch()


def _stored(rows: DataFrame, width: int) -> DataFrame:
    """The vectors, filled up with zeros to ``width``, and their segments' summaries."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.zeros((batch.num_rows, width))
            held = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            vectors[np.arange(width) < held[:, None]] = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            if (vectors**2).sum(axis=1).max(initial=0) >= LONGEST:
                raise ValueError("a vector is too long for exact scores; choose fewer steps")
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.reshape(-1)), a.shape[1]) for a in (vectors, *_summaries(vectors))]
            columns = [a.cast(pa.list_(a.type.value_type)) for a in lists]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns], names=["id", "label", "vector", "means", "deviations"])

    return saved(rows.mapInArrow(summarise, _STORED), "vectors")


def mine(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95), steps: int = 256,
    id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A component counts as the whole number of 1/``steps`` below it, so that
    scores, which are inner products, are exact and reruns agree. An anchor's
    positives are the first ``positives`` other rows of its label. For each,
    the first ``negatives`` rows of other labels are returned whose score lies
    within ``shares`` percent of the positive's. Higher scores come first,
    equal ones by identifier.

    Rows take no part if their identifier, label, vector or a component is
    NULL or not finite. Shorter vectors count as filled up with zeros.
    Repeated rows each have a place; none is a positive of a row with its
    identifier, and such anchors are taken once. ``anchors`` is a condition on
    ``rows``; NULL isn't an anchor. Without rows or anchors there is no result.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    usable = usable.select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    figures = usable.agg(F.max(F.size("vector")).alias("width"), F.count_if("anchor").alias("anchors")).first()
    unit = max(SEGMENTS)
    width = max(-(-(figures["width"] or 0) // unit), 1) * unit
    stored = _stored(usable.select("id", "label", "vector"), width)
    queries = usable.where("anchor").select("id").distinct()
    asked = stored.join(queries, "id").groupBy("id").agg(F.min(F.struct("label", "vector", "means", "deviations")).alias("row")).select("id", "row.*")
    n_blocks = max(1, -(-figures["anchors"] // ANCHORS_AT_ONCE))
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    found = [_mined(stored, asked.where(block == k).toArrow(), positives, negatives, shares) for k in range(n_blocks)]
    return reduce(DataFrame.unionByName, found)


def _mined(stored: DataFrame, asked: pa.Table, positives: int, negatives: int, shares: tuple[int, int]) -> DataFrame:
    """The result for a block of anchors."""
    spark = stored.sparkSession
    shared = spark.sparkContext.broadcast(Vectors.of(asked))
    # At most ``positives`` rows for each anchor of the block.
    near = merged(stored.mapInArrow(lambda b: _positives(b, shared.value, positives), FOUND), positives).toArrow()
    key, rank, score, id = (near.column(c).to_numpy() for c in ("key", "rank", "score", "id"))
    scores = np.full((len(asked), positives), -1, np.int64)
    scores[key, rank - 1] = score
    found = merged(stored.mapInArrow(lambda b: _negatives(b, shared.value, scores, negatives, shares), FOUND), negatives)
    pairs = pa.table({"key": key * positives + rank - 1, "anchor_id": shared.value.ids[key], "positive_id": id, "positive_score": score})
    names = spark.createDataFrame(pairs)
    return found.join(F.broadcast(names), "key").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
