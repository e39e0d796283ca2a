"""Prepares a corpus for training: filters, deduplicates, mixes and tokenizes ``documents``.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import curriculum, exact_dedup, jobs, simhash, toxicity
from storelens.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, the document with the smallest identifier stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.drop_near_copies(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are taken, repeated or left out to meet the sources' weights, in training order."""
    return curriculum.training_order(docs, weights=(5, 2, 1), most=3)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document gets its token ids."""
    return jobs.with_subword_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
