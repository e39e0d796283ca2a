"""Exact deduplication of documents as a stateful stream.

Arriving documents are reduced to a digest of their normalised text, their
identifier and a locator (file and row) of their content. A streaming query
keeps one record per digest in a disk-backed state store, without expiry: the
smallest identifier seen, where its content lies, and the number of copies.
Texts whose digests met are then compared in full, byte by byte.

Equal digests are combined before they are shuffled, so a text that makes up
a large share of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.bloom import BlockedBloomFilter
from storelens.llm.storage import located, run_folder, saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores: don't reserve disk ahead, and save changes instead of whole files.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """Text as it is compared: white-space runs become one space, NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


class DigestState:
    """The stream's keyed state: one record per digest.

    ``absorb`` may be called again as more documents arrive, also from a new
    session with the same folder; the stream goes on from its checkpoint.
    """

    SCHEMA = "digest string, id {id}, file string, row bigint"

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        self.folder, self.schema = folder, self.SCHEMA.format(id=id_type)
        self.session = spark.newSession()
        for key, value in STATE_STORE.items():
            self.session.conf.set(key, value)
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        self.session.conf.set("spark.sql.shuffle.partitions", partitions)

    def absorb(self, arrivals: DataFrame) -> None:
        """Add ``arrivals`` (digest, id, file, row) and run the stream until it has read them."""
        arrivals.write.mode("append").parquet(f"{self.folder}/arrivals")
        stream = self.session.readStream.schema(self.schema).parquet(f"{self.folder}/arrivals")
        first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first")
        query = (
            stream.groupBy("digest")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def arrivals(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.folder}/arrivals")

    def records(self) -> DataFrame:
        """digest, keep_id, keep_file, keep_row and copies of every text seen so far."""
        state = self.session.read.format("statestore").load(f"{self.folder}/state")
        first = F.col("value")["min"]
        return state.select(
            F.col("key.digest").alias("digest"),
            first["id"].alias("keep_id"),
            first["file"].alias("keep_file"),
            first["row"].alias("keep_row"),
            F.col("value")["count"].alias("copies"),
        )


def find_copies(
    docs: DataFrame, text: str = "text", id: str = "doc_id", digest: Callable[[Column], Column] = sha256_hex
) -> DataFrame:
    """Which document stays of each group of equal texts.

    Returns one row per row of ``docs``: id, file, row (where it is stored),
    digest, keep_id, copies (size of its group) and kept. Of equal texts the
    smallest identifier stays; NULL identifiers come last, and rows that are
    equal in text and identifier are told apart by their place, so exactly
    one row of each group is kept. NULL and empty texts are equal. An empty
    table gives no rows. Other columns of ``docs`` don't matter.
    """
    spark = docs.sparkSession
    docs, place = located(docs)
    rows = docs.select(
        F.col(id).alias("id"), place["file"].alias("file"), place["row"].alias("row"), normalised(F.col(text)).alias("content")
    ).withColumn("digest", digest(F.col("content")))
    state = DigestState(spark, run_folder(spark, "digests"), rows.schema["id"].dataType.simpleString())
    state.absorb(rows.select("digest", "id", "file", "row"))
    folder = f"{state.folder}/records"
    state.records().write.parquet(folder)
    records = spark.read.parquet(folder)
    decided = state.arrivals(spark).join(records, "digest").withColumn(
        "kept", (F.col("file") == F.col("keep_file")) & (F.col("row") == F.col("keep_row"))
    )
    columns = ["id", "file", "row", "digest", "keep_id", "copies", "kept"]
    clashes = _clashes(rows, records)
    if clashes is None:
        return decided.select(*columns)
    return (
        decided.join(clashes.select("digest").distinct(), "digest", "left_anti")
        .select(*columns)
        .unionByName(_by_full_text(clashes).select(*columns))
    )


def _clashes(rows: DataFrame, records: DataFrame) -> DataFrame | None:
    """Rows whose digest is shared by different texts; None if there are none.

    Only texts whose digest was met more than once can differ. A Bloom filter
    of those digests keeps the other texts out of the shuffle.
    """
    repeated = records.where("copies > 1")
    n_repeated = repeated.count()
    if not n_repeated:
        return None
    hits = BlockedBloomFilter.of(repeated, "digest", n_repeated).possible(rows, F.col("digest"))
    differing = hits.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("most"))
    differing = saved(differing.where("least != most").select("digest"), "clashes")
    return None if differing.isEmpty() else rows.join(differing, "digest")


def _by_full_text(clashes: DataFrame) -> DataFrame:
    """The same decisions for digests that failed the byte comparison, by the text itself."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first")
    groups = clashes.groupBy("content").agg(first, F.count(F.lit(1)).alias("copies"))
    return clashes.join(groups, "content").select(
        "id", "file", "row", "digest", F.col("first.id").alias("keep_id"), "copies",
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"),
    )


def drop_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that repeat an earlier text; columns unchanged."""
    docs, place = located(docs)
    dropped = find_copies(docs, text, id).where(~F.col("kept")).select("file", "row")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), place.alias("place"))
    kept = rows.join(dropped, (rows["place.file"] == dropped["file"]) & (rows["place.row"] == dropped["row"]), "left_anti")
    return kept.select("doc.*")
