"""Pre-aggregation of order lines before they meet the product table.

Line amount is ``quantity * price`` at the product's current price, and price
is constant per product, so ``sum(quantity * price) == price * sum(quantity)``
exactly. Reports therefore aggregate lines to ``(keys..., product_id)`` first
(a partial, map-side combined aggregate), and only then join the product
table. The join input shrinks from lines to distinct key/product pairs, and a
product that holds a large share of all lines arrives at the join as a few
pre-summed rows instead of one huge skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def priced_rollup(
    lines: DataFrame,
    products: DataFrame,
    keys: Sequence[str | Column] = (),
    *,
    extra_aggs: Sequence[Column] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Order lines summed per ``keys`` and product, joined to their product.

    Lines whose product is unknown drop out (inner join), as in every report
    that prices lines. Output columns, one row per ``(keys..., product_id)``:

    - ``lines``: number of lines;
    - ``units``: sum of quantity (NULL when every quantity is NULL);
    - ``amount``: ``price * units``, the exact sum of line amounts;
    - ``priced_lines``: lines with a non-NULL amount (for means);
    - ``price`` and any ``product_columns``, plus ``extra_aggs``.
    """
    grouped = lines.groupBy(*keys, "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count("quantity").alias("_quantities"),
        *extra_aggs,
    )
    priced = grouped.join(
        products.select("product_id", "price", *product_columns), "product_id"
    )
    return priced.select(
        "*",
        (F.col("price") * F.col("units")).alias("amount"),
        F.when(F.col("price").isNotNull(), F.col("_quantities"))
        .otherwise(F.lit(0))
        .alias("priced_lines"),
    ).drop("_quantities")


def money(column: Column | str) -> Column:
    """An amount as the reports' output type, DECIMAL(38,2)."""
    column = F.col(column) if isinstance(column, str) else column
    return column.cast("decimal(38,2)")
