"""The order-line feed as a stream, and its exactly-once ingestion.

Lines land as Parquet files in a folder; :func:`order_feed` reads them as a
stream. :func:`start_ingest` appends them to a published table partitioned by
ingest day (see :func:`create_feed_table`), dropping exact resent copies:

- copies inside one micro-batch are removed with ``dropDuplicates``;
- copies of rows published by earlier batches are removed with a null-safe
  anti-join against the published table. A resent copy carries the same
  ``ingested_at`` as its original, so only published rows inside the batch's
  own ``ingested_at`` range can collide: the read is pruned to the batch's
  ingest-day partitions and, through Parquet min/max statistics of files
  written in arrival order, to the row groups of that time range. Each batch
  therefore reads about as much as it writes, not whole days;
- because of that anti-join, replaying a batch after a failure writes
  nothing twice, and the checkpoint makes a restart resume where it stopped.

No watermark is used, so no line is ever dropped for arriving late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from storelens.model import ORDER_LINE_COLUMNS
from storelens.sources.publish import table_location

_TYPES = {"bigint": LongType(), "int": IntegerType(), "date": DateType(), "string": StringType(), "timestamp": TimestampType()}
FEED_SCHEMA = StructType([StructField(name, _TYPES[kind]) for name, kind in ORDER_LINE_COLUMNS])
FEED_COLUMNS = [name for name, _ in ORDER_LINE_COLUMNS]
INGEST_DAY = "ingest_day"
PUBLISHED_SCHEMA = StructType([*FEED_SCHEMA.fields, StructField(INGEST_DAY, DateType())])


def order_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The order lines landing as Parquet files under ``landing``, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# Folder name Spark gives the partition of rows whose ingest day is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _published_days(spark: SparkSession, table_path: str, days: list[str]) -> DataFrame | None:
    """Published rows in the given ingest-day partitions, or None if none exist.

    Only those partition folders are listed (one glob over the days), so the
    cost of a batch does not grow with the history of the table.
    """
    if not days:
        return None
    pattern = f"{table_path}/{INGEST_DAY}={{{','.join(sorted(days))}}}"
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).option("basePath", table_path).parquet(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def create_feed_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the table that the feed is appended to, unless it exists."""
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in PUBLISHED_SCHEMA)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({INGEST_DAY}){where}")


def append_new_lines(batch: DataFrame, table: str) -> None:
    """Append the rows of ``batch`` not yet in the published ``table``."""
    spark = batch.sparkSession
    fresh = batch.select(*FEED_COLUMNS).dropDuplicates().withColumn(
        INGEST_DAY, F.to_date("ingested_at")
    )
    # One row: the batch's arrival range and its distinct ingest days, whose
    # number is bounded by the calendar. Taken from the raw batch, which has
    # the same range as its deduplicated rows, so it needs no shuffle.
    span = batch.agg(
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
        F.collect_set(F.date_format("ingested_at", "yyyy-MM-dd")).alias("days"),
        F.count_if(F.col("ingested_at").isNull()).alias("unstamped"),
    ).first()
    if not span["days"] and not span["unstamped"]:
        return
    days = list(span["days"]) + ([NULL_PARTITION] if span["unstamped"] else [])
    published = _published_days(spark, table_location(spark, table), days)
    if published is not None:
        in_range = F.col("ingested_at").between(
            F.lit(span["first"]), F.lit(span["last"])
        )
        if span["unstamped"]:
            in_range = in_range | F.col("ingested_at").isNull()
        earlier = published.where(in_range).select(*FEED_COLUMNS, INGEST_DAY)
        same = reduce(
            lambda acc, name: acc & fresh[name].eqNullSafe(earlier[name]),
            FEED_COLUMNS[1:],
            fresh[FEED_COLUMNS[0]].eqNullSafe(earlier[FEED_COLUMNS[0]]),
        )
        fresh = fresh.join(earlier, same & fresh[INGEST_DAY].eqNullSafe(earlier[INGEST_DAY]), "left_anti")
    # Arrival order inside each file keeps its ingested_at statistics tight
    # for the pruning above; sorting within tasks needs no shuffle.
    fresh.sortWithinPartitions(INGEST_DAY, "ingested_at").write.insertInto(table)


def start_ingest(
    feed: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending the feed to the published ``table``.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running on a processing-time trigger.
    """
    writer = (
        feed.writeStream
        .foreachBatch(lambda batch, _: append_new_lines(batch, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_lines(spark: SparkSession, table: str) -> DataFrame:
    """The ingested order lines with their seven source columns."""
    return spark.table(table).select(*FEED_COLUMNS)
