"""Operational reports: table sizes, status mix, bad-line rates, the
executive dashboard and order-size buckets.

One-row results are built from global aggregates (each exactly one row) and
combined with cross joins of those single rows; nothing else is broadcast
explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import pct, pct_sql, ratio, ratio_sql
from storelens.model import (
    BAD_SQL,
    REALISED_SQL,
    Shop,
    is_bad,
    is_realised,
    month_label,
    month_start,
    realised_lines,
)
from storelens.operators.rollups import money, priced_rollup

# Quantity buckets: label and inclusive bounds; anything else is the last label.
SIZE_BUCKETS = (("1-5 units", 1, 5), ("6-10 units", 6, 10), ("11-15 units", 11, 15))
SIZE_OTHERWISE = "16-19 units"


def _one_row(df: DataFrame) -> DataFrame:
    """A global aggregate: exactly one row, so broadcasting it is bounded."""
    return F.broadcast(df)


def table_counts(shop: Shop) -> DataFrame:
    """Row counts of the customer, product, category and order-line tables."""
    counts = [
        _one_row(shop.customers.agg(F.count(F.lit(1)).alias("total_customers"))),
        _one_row(shop.products.agg(F.count(F.lit(1)).alias("total_products"))),
        _one_row(shop.categories.agg(F.count(F.lit(1)).alias("total_categories"))),
        _one_row(shop.orders.agg(F.count(F.lit(1)).alias("total_orders"))),
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.crossJoin(other)
    return out


TABLE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM shop_customers) AS total_customers,
       (SELECT COUNT(*) FROM shop_products) AS total_products,
       (SELECT COUNT(*) FROM shop_categories) AS total_categories,
       (SELECT COUNT(*) FROM shop_order_lines) AS total_orders
"""


def order_status_mix(shop: Shop) -> DataFrame:
    """Lines and their percentage per status exactly as stored (NULL is one
    group), most frequent first."""
    per_status = shop.orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    total = _one_row(per_status.agg(F.sum("order_count").alias("_total")))
    return (
        per_status.crossJoin(total)
        .select("status", "order_count", pct("order_count", "_total").alias("pct_of_orders"))
        .orderBy(F.desc("order_count"), F.asc_nulls_first("status"))
    )


ORDER_STATUS_MIX_SQL = f"""
WITH s AS (SELECT status, COUNT(*) AS n FROM shop_order_lines GROUP BY 1),
t AS (SELECT SUM(n) AS total FROM s)
SELECT status, CAST(n AS BIGINT) AS order_count, {pct_sql('n', 'total')} AS pct_of_orders
FROM s, t ORDER BY n DESC, status NULLS FIRST
"""


def _bad_rates(shop: Shop, min_orders: int) -> DataFrame:
    per_product = shop.orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(is_bad()).alias("_bad")
    )
    return (
        per_product.where(F.col("_lines") >= min_orders)
        .join(shop.products.select("product_id", "product_name", "price"), "product_id")
        .withColumn("_rate", pct("_bad", "_lines"))
    )


def product_cancel_rates(shop: Shop, min_orders: int = 5, n: int | None = 15) -> DataFrame:
    """The ``n`` products with at least ``min_orders`` lines and the highest
    share of cancelled or returned lines (ties by id)."""
    ranked = (
        _bad_rates(shop, min_orders)
        .select(
            "product_id",
            "product_name",
            F.col("_lines").alias("total_orders"),
            F.col("_bad").alias("cancelled_or_returned"),
            F.col("_rate").alias("pct_cancelled_or_returned"),
        )
        .orderBy(F.desc("pct_cancelled_or_returned"), F.asc("product_id"))
    )
    return ranked.limit(n) if n is not None else ranked


PRODUCT_CANCEL_RATES_SQL = f"""
WITH a AS (SELECT product_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE {BAD_SQL}) AS bad
           FROM shop_order_lines GROUP BY 1 HAVING COUNT(*) >= 5)
SELECT p.product_id, p.product_name, CAST(a.n AS BIGINT) AS total_orders,
       CAST(a.bad AS BIGINT) AS cancelled_or_returned,
       {pct_sql('a.bad', 'a.n')} AS pct_cancelled_or_returned
FROM a JOIN shop_products p USING (product_id)
ORDER BY pct_cancelled_or_returned DESC, p.product_id LIMIT 15
"""


def high_risk_products(shop: Shop, min_orders: int = 10) -> DataFrame:
    """Products with at least ``min_orders`` lines of any status, their bad
    lines and bad rate, highest rate first; ``avg_price`` is the price."""
    return (
        _bad_rates(shop, min_orders)
        .select(
            "product_id",
            "product_name",
            F.col("_lines").alias("total_orders"),
            F.col("_bad").alias("bad_orders"),
            F.col("_rate").alias("bad_rate_pct"),
            money("price").alias("avg_price"),
        )
        .orderBy(F.desc("bad_rate_pct"), F.asc("product_id"))
    )


HIGH_RISK_PRODUCTS_SQL = f"""
WITH a AS (SELECT product_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE {BAD_SQL}) AS bad
           FROM shop_order_lines GROUP BY 1 HAVING COUNT(*) >= 10)
SELECT p.product_id, p.product_name, CAST(a.n AS BIGINT) AS total_orders,
       CAST(a.bad AS BIGINT) AS bad_orders, {pct_sql('a.bad', 'a.n')} AS bad_rate_pct,
       CAST(p.price AS DECIMAL(38,2)) AS avg_price
FROM a JOIN shop_products p USING (product_id)
ORDER BY bad_rate_pct DESC, p.product_id
"""


def executive_dashboard(shop: Shop, low_stock: int = 10) -> DataFrame:
    """One row of headline KPIs. Line counts and distinct buyers and products
    use all lines (unknown ids count); revenue uses lines with a known
    product; "orders" here are lines."""
    lines = _one_row(
        shop.orders.agg(
            F.count(F.lit(1)).alias("_all"),
            F.count_if(is_realised()).alias("completed_orders"),
            F.count_distinct(F.when(is_realised(), F.col("customer_id"))).alias("active_customers"),
            F.count_distinct(F.when(is_realised(), F.col("product_id"))).alias("products_sold"),
        )
    )
    revenue = _one_row(
        priced_rollup(realised_lines(shop.orders), shop.products).agg(
            F.sum("amount").alias("_revenue")
        )
    )
    customers = _one_row(shop.customers.agg(F.count(F.lit(1)).alias("total_customers")))
    low = _one_row(
        shop.products.agg(F.count_if(F.col("stock") < low_stock).alias("critical_low_stock_products"))
    )
    return customers.crossJoin(lines).crossJoin(revenue).crossJoin(low).select(
        "total_customers",
        "active_customers",
        "completed_orders",
        pct("completed_orders", "_all", 1).alias("completion_rate_pct"),
        money("_revenue").alias("realised_revenue"),
        ratio("_revenue", "completed_orders", 2).alias("avg_order_value"),
        "products_sold",
        "critical_low_stock_products",
    )


EXECUTIVE_DASHBOARD_SQL = f"""
WITH l AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE {REALISED_SQL}) AS done,
                  COUNT(DISTINCT CASE WHEN {REALISED_SQL} THEN customer_id END) AS active,
                  COUNT(DISTINCT CASE WHEN {REALISED_SQL} THEN product_id END) AS sold
           FROM shop_order_lines),
r AS (SELECT SUM(l.quantity * p.price) AS revenue FROM shop_order_lines l
      JOIN shop_products p USING (product_id) WHERE {REALISED_SQL.replace('status', 'l.status')})
SELECT (SELECT COUNT(*) FROM shop_customers) AS total_customers,
       CAST(active AS BIGINT) AS active_customers, CAST(done AS BIGINT) AS completed_orders,
       {pct_sql('done', 'n', 1)} AS completion_rate_pct,
       CAST(revenue AS DECIMAL(38,2)) AS realised_revenue,
       {ratio_sql('revenue', 'done', 2, n_scale=2)} AS avg_order_value,
       CAST(sold AS BIGINT) AS products_sold,
       (SELECT COUNT(*) FROM shop_products WHERE stock < 10) AS critical_low_stock_products
FROM l, r
"""


def return_cancel_trend(shop: Shop) -> DataFrame:
    """Per order month, all lines: line count, bad lines and their rate."""
    per_month = shop.orders.groupBy(month_start("order_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(is_bad()).alias("bad_orders")
    )
    return per_month.select(
        month_label("_month").alias("month"), "total_orders", "bad_orders", pct("bad_orders", "total_orders").alias("bad_rate_pct")
    ).orderBy("month")


RETURN_CANCEL_TREND_SQL = f"""
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE {BAD_SQL}) AS bad FROM shop_order_lines GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS total_orders, CAST(bad AS BIGINT) AS bad_orders,
       {pct_sql('bad', 'n')} AS bad_rate_pct
FROM m ORDER BY month
"""


def size_bucket(quantity) -> F.Column:
    """Quantity bucket label; NULL, zero, negative and 16+ fall in the last."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    label = None
    for name, low, high in SIZE_BUCKETS:
        label = (F.when if label is None else label.when)(quantity.between(low, high), F.lit(name))
    return label.otherwise(F.lit(SIZE_OTHERWISE))


def order_size_distribution(shop: Shop) -> DataFrame:
    """Lines of any status per quantity bucket, ordered by each bucket's
    least quantity."""
    per_bucket = shop.orders.groupBy(size_bucket("quantity").alias("order_size_bucket")).agg(
        F.count(F.lit(1)).alias("num_orders"), F.min("quantity").alias("_least")
    )
    return per_bucket.orderBy(F.asc_nulls_first("_least"), "order_size_bucket").select(
        "order_size_bucket", "num_orders"
    )


ORDER_SIZE_DISTRIBUTION_SQL = """
WITH b AS (SELECT CASE WHEN quantity BETWEEN 1 AND 5 THEN '1-5 units'
                       WHEN quantity BETWEEN 6 AND 10 THEN '6-10 units'
                       WHEN quantity BETWEEN 11 AND 15 THEN '11-15 units'
                       ELSE '16-19 units' END AS order_size_bucket, quantity FROM shop_order_lines)
SELECT order_size_bucket, CAST(COUNT(*) AS BIGINT) AS num_orders FROM b
GROUP BY 1 ORDER BY MIN(quantity) NULLS FIRST, 1
"""
