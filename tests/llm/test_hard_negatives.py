"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, key int, score int"


def made_up(n=700, seed=1):
    """Vectors around a few centres, with copies, ties and rows that take no part; "key" and "score" clash."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 20))
    rows = [(k, (centres[k % 5] * 0.3 + rng.normal(size=20) * 0.2).tolist(), int(rng.integers(3)), 0, 0) for k in range(n)]
    rows += [(n + k, rows[k][1], rows[k][2] if k % 2 else 1, 0, 0) for k in range(60)]
    rows += [(n + 100, None, 1, 0, 0), (n + 101, [None] * 20, 1, 0, 0), (n + 102, [float("nan")] * 20, 1, 0, 0), (n + 103, [float("inf")] * 20, 1, 0, 0)]
    return [*rows, (n + 104, rows[0][1], None, 0, 0), (None, rows[0][1], 1, 0, 0), (n + 150, [0.5], 2, 0, 0), (n + 200, [], 2, 0, 0)]


def brute_force(rows, every):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([np.floor(256 * np.float64(np.float32(r[1] + [0.0] * (20 - len(r[1]))))) for r in rows]).astype(int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [tuple(map(int, (ids[a], ids[p], k + 1, ids[j], scores[p], scores[j]))) for k, j in enumerate(fits[:3])]
    return sorted(out)


def mined(spark, rows, every=10):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), anchors=F.col("vec_id") % every == 0)
    return sorted(map(tuple, found.collect()))


def test_matches_brute_force(spark, monkeypatch):
    rows = made_up()
    want = brute_force(rows, 10)
    assert len(want) > 500 and mined(spark, rows) == want
    for name, value in {"ANCHORS_AT_ONCE": 30, "ANCHORS": 7, "ROWS": 50}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert mined(spark, rows) == want


def test_without_rows_or_anchors(spark):
    rows = made_up()
    assert mined(spark, []) == []
    assert mined(spark, rows[1:100], every=10**6) == []
    assert mined(spark, [r for r in rows if r[1] is None]) == []


def test_bounds_drop_pairs_and_keep_what_is_sought():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.integers(-60, 60, (400, 8)), 4, axis=1) + rng.integers(-3, 4, (400, 32)).astype(float)
    means, deviations = hard_negatives._summaries(vectors)
    rows = hard_negatives.Vectors(np.arange(400), np.full(400, "a"), vectors, means, deviations)
    scores = (vectors @ vectors.T).astype(int)
    low, high = np.full(400, 30_000.0), np.full(400, 60_000.0)
    i, j, score = hard_negatives._within(rows, rows, np.ones((400, 400), bool), low, high)
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(a.tolist() for a in np.nonzero((scores >= 30_000) & (scores <= 60_000)))))
    assert (score == scores[i, j]).all()
