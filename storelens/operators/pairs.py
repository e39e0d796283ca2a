"""Co-occurrence of items within baskets.

Lines are first reduced to one row per (basket, item) with its multiplicity,
so repeated lines are combined map-side and a pair of items is emitted once
per basket with weight ``n_a * n_b`` - the number of line pairs it stands for.
Pair counts are summed per item pair before any attribute (such as a name) is
attached.

The pairs of an ordinary basket are made where the basket lies. A very large
basket is cut into blocks of items, and each two blocks meet in a row group of
their own, so that its pairs are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items above which a basket is cut into blocks of about this size.
BLOCK_ITEMS = 1000


def item_pairs(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """``item_a < item_b`` pairs sharing a basket, with the number of line
    pairs (``pairs``) over all baskets. Lines of one item never pair, and nor
    do lines without a basket or item."""
    counts = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).groupBy("basket", "item").agg(F.count(F.lit(1)).alias("n"))
    sized = counts.withColumn("items", F.count(F.lit(1)).over(Window.partitionBy("basket")))
    small, large = sized.where(F.col("items") <= BLOCK_ITEMS), sized.where(F.col("items") > BLOCK_ITEMS)
    ordinary = small.alias("a").join(small.alias("b"), F.expr("a.basket = b.basket AND a.item < b.item"))
    # The first block of a pair is never the greater one, so every two items meet once.
    blocks = F.ceil(F.col("items") / BLOCK_ITEMS)
    cut = large.withColumn("last", blocks - 1).withColumn("block", F.pmod(F.xxhash64("item"), blocks))
    firsts = cut.withColumnRenamed("block", "first").withColumn("second", F.explode(F.sequence("first", "last")))
    seconds = cut.withColumnRenamed("block", "second").withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), "second")))
    same = "a.basket = b.basket AND a.first = b.first AND a.second = b.second AND (a.first < a.second OR a.item < b.item)"
    spread = firsts.alias("a").join(seconds.alias("b"), F.expr(same))
    pair = ["least(a.item, b.item) AS item_a", "greatest(a.item, b.item) AS item_b", "a.n * b.n AS pairs"]
    return ordinary.selectExpr(*pair).unionByName(spread.selectExpr(*pair)).groupBy("item_a", "item_b").agg(F.sum("pairs").alias("pairs"))
