"""Monthly figures kept current as order lines arrive.

Both jobs are stateful streaming aggregations keyed by order month, without
a watermark: a line that arrives months late still updates its own month,
and the state holds one small row per month. Every micro-batch appends the
months that it changed, with its number, and readers take each month's latest
row. So the table can be read at any time, replaying a batch after a failure
repeats the same rows, and the checkpointed state lets a restart continue
without losing or double-counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.numeric import pct
from storelens.model import is_bad, is_realised, month_label, month_start
from storelens.operators.rollups import money


def monthly_revenue_state(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming realised lines with a known product per order month.

    Products is a static table joined to each micro-batch; Spark broadcasts it
    when its measured size allows and shuffles it otherwise.
    """
    priced = feed.where(is_realised()).join(products.select("product_id", "price"), "product_id")
    return priced.groupBy(month_start("order_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.sum(F.col("quantity") * F.col("price")).alias("realised_revenue"),
    ).select(month_label("_month").alias("order_month"), "orders_placed", "realised_revenue")


def return_cancel_state(feed: DataFrame) -> DataFrame:
    """Streaming line counts and bad-line counts per order month."""
    return feed.groupBy(month_start("order_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(is_bad()).alias("bad_orders")
    ).select(month_label("_month").alias("month"), "total_orders", "bad_orders")


def start_monthly_table(
    state: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the table at ``table_path`` at the aggregation's result.

    The table belongs to its checkpoint: a new checkpoint needs a new table.
    """
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda batch, number: batch.withColumn(_BATCH, F.lit(number)).coalesce(1).write.mode("append").parquet(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_BATCH = "batch_number"


def _latest(spark: SparkSession, table_path: str, month: str) -> DataFrame:
    """Each month's row of the last batch that changed it."""
    rows = spark.read.parquet(table_path)
    figures = F.struct(*[name for name in rows.columns if name not in (month, _BATCH)])
    return rows.groupBy(month).agg(F.max_by(figures, _BATCH).alias("_row")).select(month, "_row.*")


def read_monthly_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The kept monthly revenue table, in the batch report's shape."""
    return _latest(spark, table_path, "order_month").select(
        "order_month",
        F.col("orders_placed").cast("bigint").alias("orders_placed"),
        money("realised_revenue").alias("realised_revenue"),
    ).orderBy("order_month")


def read_return_cancel_trend(spark: SparkSession, table_path: str) -> DataFrame:
    """The kept monthly bad-line table, in the batch report's shape."""
    return _latest(spark, table_path, "month").select(
        "month",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("bad_orders").cast("bigint").alias("bad_orders"),
        pct("bad_orders", "total_orders").alias("bad_rate_pct"),
    ).orderBy("month")
