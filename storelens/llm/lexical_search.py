"""Ranks documents for stated items by the words they share, without an index of the documents.

All terms of the items form one Aho-Corasick automaton, each guarded by a
blank on both sides so that it matches whole terms only. Every document is
scanned once; the automaton's outputs are the terms, and each term lists its
items. The scan's counts are stored, since a score needs figures of the whole
corpus, and a second pass over them scores and ranks.

Items come in blocks whose text is of bounded size. Only one block's automaton
is broadcast at a time, and each block is one scan of the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.best import FOUND, Best, merged
from storelens.llm.storage import saved

#: Bytes of item texts whose terms share an automaton.
BLOCK_BYTES = 2_000_000
#: Scores that a task holds at once.
CELLS = 2_000_000
# ASCII letters in lower case and digits stay, as do the bytes of other characters; the rest separates terms.
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _guarded(text: str | None) -> str:
    """The terms of a text between blanks, one character for each byte of UTF-8."""
    return f" {(text or '').encode('utf-8', 'surrogatepass').translate(_FOLD).decode('latin-1')} "


def _terms(text: str | None) -> list[str]:
    return _guarded(text).split(" ")


class ItemTerms:
    """The distinct terms of a block of items, and for each term the items that hold it."""

    def __init__(self, texts: list[list[str | None]]):
        numbers: dict[str, int] = {}
        pairs = [(numbers.setdefault(term, len(numbers)), item) for item, own in enumerate(texts) for term in sorted({t for text in own for t in _terms(text) if t})]
        term, self.item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        self.n_items = len(texts)
        self.n_items_of = np.bincount(term, minlength=len(numbers))
        self.first = np.cumsum(self.n_items_of) - self.n_items_of
        self.automaton = ahocorasick.Automaton()
        for text, number in numbers.items():
            self.automaton.add_word(f" {text} ", number)
        self.automaton.make_automaton()

    def count(self, text: str | None) -> tuple[int, Counter]:
        """The number of terms in a text, and how often each known one occurs."""
        guarded = _guarded(text)
        found = Counter(map(itemgetter(1), self.automaton.iter(guarded))) if len(self.first) else Counter()
        return len(guarded.split()), found


def _scan(batches: Iterator[pa.RecordBatch], known: ItemTerms) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [known.count(text.as_py()) for text in batch.column("text")]
        columns = {
            "doc": batch.column("doc"),
            "n": pa.array([n for n, _ in counted], pa.int64()),
            "terms": pa.array([list(found) for _, found in counted], pa.list_(pa.int32())),
            "times": pa.array([list(found.values()) for _, found in counted], pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _scores(known: ItemTerms, weights: np.ndarray, length: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Every item's score of every document; ``doc``, ``term`` and ``times`` list what the documents hold."""
    worth = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))
    each = known.n_items_of[term]
    at = np.repeat(known.first[term] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    out = np.zeros(len(length) * known.n_items, np.int64)
    np.add.at(out, np.repeat(doc, each) * known.n_items + known.item[at], np.repeat(worth, each))
    return out.reshape(-1, known.n_items)


def _rank(batches: Iterator[pa.RecordBatch], known: ItemTerms, weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> Iterator[pa.RecordBatch]:
    best = Best(known.n_items, most, least=1)
    for batch in batches:
        docs, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "n"))
        terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy(zero_copy_only=False)
        held = terms.value_lengths().to_numpy(zero_copy_only=False)
        terms, ends = terms.flatten().to_numpy(zero_copy_only=False), np.cumsum(held)
        # Documents are taken together as long as their scores and the terms' items fit.
        cost = np.cumsum(np.add.reduceat(np.append(known.n_items_of[terms], 0), ends - held) * (held > 0) + known.n_items)
        length = 100 - 90 + (90 * n * n_docs) // n_terms
        start = 0
        while start < len(docs):
            stop = max(start + 1, int(np.searchsorted(cost, CELLS + (cost[start - 1] if start else 0), "right")))
            own = slice(ends[start] - held[start], ends[stop - 1])
            doc = np.repeat(np.arange(stop - start), held[start:stop])
            scores = _scores(known, weights, length[start:stop], doc, terms[own], times[own])
            floor = np.maximum(best.floor, np.partition(scores, -most, axis=0)[-most]) if len(scores) > most else best.floor
            row, item = np.nonzero(scores >= floor)
            best.add(item, scores[row, item], docs[start:stop][row])
            start = stop
    yield best.batch()


def _search_block(docs: DataFrame, items: pa.Table, most: int) -> DataFrame:
    """The best documents of a bounded number of items; ``items`` has item_id and its texts."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ItemTerms(items.column("texts").to_pylist()))
    counted = saved(docs.mapInArrow(lambda b: _scan(b, shared.value), "doc bigint, n bigint, terms array<int>, times array<bigint>"), "item-terms")
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"] or 1
    # As many rows as the block's items have distinct terms.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    df = np.zeros(len(shared.value.first), np.int64)
    df[holding["term"]] = holding["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    found = counted.where("doc is not null").mapInArrow(lambda b: _rank(b, shared.value, weights, n_docs, n_terms, most), FOUND)
    names = spark.createDataFrame(pa.table({"key": pa.array(range(len(items)), pa.int64()), "item_id": items.column("item_id")}))
    return merged(found, most).join(F.broadcast(names), "key").select("item_id", "rank", F.col("id").alias("doc"), "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10, text: str = "text", id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The ``most`` highest-scoring documents for each item: item_id, rank, doc, score.

    A term is a run of ASCII letters and digits and of all characters beyond
    ASCII; A-Z equal a-z. A document scores for each distinct term of the item
    that it holds, the more for rare terms and frequent ones, the less for its
    length (BM25 in whole numbers). Scores are above 0; equal ones go by
    identifier.

    NULL and empty texts have no terms. Rows of ``items`` that share an
    identifier, NULL included, are one item with all their terms. Repeated
    documents each have a place. A document without an identifier counts in
    the corpus figures, but can't be returned. Without documents or items
    there are no rows. Other columns don't matter.
    """
    docs = docs.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    texts = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    return reduce(DataFrame.unionByName, (_search_block(docs, texts.where(block == k).toArrow(), most) for k in range(n_blocks)))


#: DuckDB SQL over documents and benchmark: the ten best documents of each item.
RANKED_DOCUMENTS_SQL = r"""
WITH d AS (SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+') AS terms FROM documents),
t AS (SELECT doc_id, unnest(terms) AS term FROM d),
h AS (SELECT doc_id, term, COUNT(*) AS tf FROM t GROUP BY ALL),
n AS (SELECT doc_id, CAST(len(terms) AS BIGINT) AS n FROM d WHERE len(terms) > 0),
s AS (SELECT CAST(COUNT(*) AS BIGINT) AS docs, CAST(SUM(n) AS BIGINT) AS total FROM n),
m AS (SELECT doc_id, 10 + (90 * n * docs) // total AS m FROM n, s),
w AS (SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * COUNT(*) + 1))) AS BIGINT) AS w FROM h, s GROUP BY term, docs),
i AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term FROM benchmark),
r AS (SELECT item_id, doc_id, CAST(SUM(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
      FROM i JOIN h USING (term) JOIN w USING (term) JOIN m USING (doc_id) GROUP BY ALL)
SELECT item_id, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
