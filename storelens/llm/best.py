"""The highest scores of many keys, kept while a task meets them one batch after another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Best:
    """For each key from 0 on, its ``most`` highest scores so far; equal scores go by ``id``."""

    def __init__(self, n_keys: int, most: int, least: int):
        """Scores below ``least`` don't count; ``floor`` is what a further score of a key must reach."""
        self.most, self.floor = most, np.full(n_keys, least, np.int64)
        self.key = self.score = self.id = np.empty(0, np.int64)

    def add(self, key: np.ndarray, score: np.ndarray, id: np.ndarray) -> None:
        key, score, id = (np.concatenate(p) for p in ((self.key, key), (self.score, score), (self.id, id)))
        order = np.lexsort((id, -score, key))
        key, score, id = key[order], score[order], id[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        last = place == self.most - 1
        self.floor[key[last]] = score[last]
        kept = place < self.most
        self.key, self.score, self.id = key[kept], score[kept], id[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in (self.key, self.score, self.id)], names=["key", "score", "id"])


#: Columns of what tasks return.
FOUND = "key bigint, score bigint, id bigint"


def merged(found: DataFrame, most: int) -> DataFrame:
    """The best of what all tasks found, with ``rank`` from 1. Each task gives at most ``most`` rows for a key."""
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)
