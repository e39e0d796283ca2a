"""Ranking of documents for items, against SQL and against figures worked out by hand."""

import duckdb
import pytest

from storelens.llm import lexical_search
from tests.oracle import data_dir

LONG = "filler words " * 20_000
# Made-up documents: NULLs, no terms, ties, repeated rows, a very long text; "key" and "rank" clash with columns of the operator.
DOCS = [
    (1, "Red fox", 0, 0), (2, "red FOX!", 0, 0), (3, None, 0, 0), (4, " \n-", 0, 0), (5, LONG + "red", 0, 0), (6, "Größe größe", 0, 0),
    (7, "foxes redden", 0, 0), (8, "fox fox fox", 0, 0), (8, "fox fox fox", 0, 0), (None, "red fox", 0, 0), (10, "x" * 50_000, 0, 0),
]
ITEMS = [("a", "red"), ("a", "RED"), ("b", None), ("c", "größe, unheard-of"), (None, "fox"), ("d", "GRÖSSE")]


def ranked(spark, docs=DOCS, items=ITEMS, **more):
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, key int, rank int")
    items = spark.createDataFrame(items, "item_id string, text string")
    found = lexical_search.search(docs, items, **more).collect()
    return {item: [r.doc for r in sorted(found, key=lambda r: r.rank) if r.item_id == item] for item in {r.item_id for r in found}}


def test_odd_rows(spark):
    found = ranked(spark)
    assert found == {"a": [1, 2, 5], "c": [6], None: [8, 8, 1, 2]}
    assert ranked(spark, most=1) == {"a": [1], "c": [6], None: [8]}
    assert ranked(spark, docs=[]) == ranked(spark, items=[]) == {}


def test_items_in_several_blocks(spark, monkeypatch):
    whole = ranked(spark)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 10)
    monkeypatch.setattr(lexical_search, "CELLS", 3)
    assert ranked(spark) == whole


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    got = lexical_search.search(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))).collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())
