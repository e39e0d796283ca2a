"""One job per document-preparation step: ``job(spark, folder) -> DataFrame``.

The folder holds the tables ``documents``, ``labels`` and ``pages`` as Parquet.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import curriculum, exact_dedup, lexical_search, paragraph_sketch, repeated_text, simhash, token_files, toxicity, unigram, url_filter, warc
from storelens.llm.storage import run_folder, saved

log = logging.getLogger(__name__)

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_dedup.find_copies(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_groups(_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights 5, 2, 1 takes, in training order."""
    mixed = curriculum.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "positions")


def _held_out() -> Column:
    """A fifth of the documents, chosen by identifier, is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.LinearModel:
    labels = _table(docs.sparkSession, folder, "labels")
    return toxicity.fit(docs, labels.where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        toxicity.toxicity(F.col("text"), toxicity_model(docs, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def vocabulary(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as coded token files and reads back where each document lies, with a checksum of its ids."""
    files = run_folder(spark, "tokens")
    tokenizer = Path(vocabulary("word_bpe_49k.json")).read_text(encoding="utf-8")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer, end=2)
    return token_files.read_documents(spark, files, with_ids=False).withColumnRenamed("doc", "doc_id")


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token ids of every document, and whether they decode to its text."""
    return with_subword_ids(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def with_subword_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with token_ids and lossless."""
    pieces = unigram.Pieces.read(vocabulary("piece_bpe_32k.model"))
    tokens = unigram.encoded(docs.sparkSession, F.col("text"), pieces)
    docs = docs.drop("token_ids", "lossless").withColumn("__tokens", tokens)
    return docs.withColumns({"token_ids": F.col("__tokens.ids"), "lossless": F.col("__tokens.lossless")}).drop("__tokens")


def compared_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of each document's text and ``edited`` text, and how alike it is to that and to ``next_text``."""
    kept = {"edited_sha256": F.sha2("edited", 256)} | {
        name: paragraph_sketch.paragraphs(F.col(text)) for name, text in (("old", "text"), ("new", "edited"), ("other", "next_text"))
    }
    rows = versions.withColumns(kept).select("doc_id", "n_chars", *kept)
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        paragraph_sketch.fingerprint(F.col("old")).alias("fingerprint"),
        paragraph_sketch.fingerprint(F.col("new")).alias("edited_fingerprint"),
        paragraph_sketch.difference(F.col("old"), F.col("new"))["likeness"].alias("near_edited"),
        paragraph_sketch.difference(F.col("old"), F.col("other"))["likeness"].alias("near_next"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of what is left."""
    left = repeated_text.without_repeats(_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    found = lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("doc", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what these hold; bytes that can't be read are logged."""
    files = run_folder(spark, "warc")
    warc.write(_table(spark, folder, "pages"), files, id="page_id", payload="html")
    found = saved(warc.read(spark, files, payloads=False), "warc-records")
    lost = found.where("gap is not null").agg(F.count(F.lit(1)).alias("gaps"), F.sum(F.col("end") - F.col("start")).alias("bytes")).first()
    if lost["gaps"]:
        log.warning("%s bytes in %s gaps hold no record; their places are in %s", lost["bytes"], lost["gaps"], found.inputFiles())
    records = found.where("gap is null")
    return records.select(
        F.col("id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").cast("bigint").alias("refers_to")
    )
