"""Revenue reports: overview, monthly and yearly trends, seasonality, losses.

Every report here prices lines through :func:`priced_rollup`, which sums
quantities per grouping key and product before the product join. Month-level
outputs are tiny (twelve rows a year), so the month-over-month windows at the
end of the plans run over those few rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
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


def revenue_overview(shop: Shop) -> DataFrame:
    """One row over lines with a known product, any status: line count, gross
    value, realised revenue (0 when no line is realised) and the share of
    lines (not of value) that were cancelled or returned."""
    lines = shop.orders.select(
        "product_id", "quantity", is_realised().alias("_real"), is_bad().alias("_bad")
    )
    rolled = priced_rollup(lines, shop.products, ["_real", "_bad"])
    totals = rolled.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total_orders"),
        F.sum("amount").alias("gross"),
        F.coalesce(F.sum(F.when(F.col("_real"), F.col("amount")).otherwise(F.lit(0))), F.lit(0)).alias("realised"),
        F.sum(F.when(F.col("_bad"), F.col("lines")).otherwise(F.lit(0))).alias("bad"),
    )
    return totals.select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money("gross").alias("gross_order_value"),
        money("realised").alias("realised_revenue"),
        pct("bad", "total_orders").alias("pct_cancelled_or_returned"),
    )


REVENUE_OVERVIEW_SQL = f"""
WITH t AS (
  SELECT COUNT(*) AS total_orders,
         SUM(l.quantity * p.price) AS gross,
         SUM(CASE WHEN {REALISED_SQL} THEN l.quantity * p.price ELSE 0 END) AS realised,
         SUM(CASE WHEN {BAD_SQL} THEN 1 ELSE 0 END) AS bad
  FROM shop_order_lines l JOIN shop_products p USING (product_id))
SELECT CAST(total_orders AS BIGINT) AS total_orders,
       CAST(gross AS DECIMAL(38,2)) AS gross_order_value,
       CAST(realised AS DECIMAL(38,2)) AS realised_revenue,
       {pct_sql('bad', 'total_orders')} AS pct_cancelled_or_returned
FROM t
"""


def _monthly(shop: Shop) -> DataFrame:
    rolled = priced_rollup(
        realised_lines(shop.orders), shop.products, [month_start("order_date").alias("_month")]
    )
    return rolled.groupBy("_month").agg(
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("revenue"),
        F.sum("priced_lines").alias("priced_lines"),
    ).select(month_label("_month").alias("order_month"), "lines", "revenue", "priced_lines")


def monthly_revenue(shop: Shop) -> DataFrame:
    """Realised lines with a known product per order month: ``orders_placed``
    counts lines (despite its name) and ``realised_revenue`` sums amounts."""
    return _monthly(shop).select(
        "order_month",
        F.col("lines").alias("orders_placed"),
        money("revenue").alias("realised_revenue"),
    ).orderBy("order_month")


_MONTHLY_SQL = f"""
  SELECT strftime(l.order_date, '%Y-%m') AS order_month,
         COUNT(*) AS lines,
         SUM(l.quantity * p.price) AS revenue,
         COUNT(l.quantity * p.price) AS priced_lines
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  WHERE {REALISED_SQL.replace('status', 'l.status')}
  GROUP BY 1
"""

MONTHLY_REVENUE_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT order_month, CAST(lines AS BIGINT) AS orders_placed,
       CAST(revenue AS DECIMAL(38,2)) AS realised_revenue
FROM m ORDER BY order_month
"""


def monthly_revenue_growth(shop: Shop) -> DataFrame:
    """Monthly realised revenue, the previous listed month's revenue (months
    without sales are skipped, not filled) and the growth percentage."""
    monthly = _monthly(shop).select("order_month", money("revenue").alias("revenue"))
    previous = F.lag("revenue").over(Window.orderBy("order_month"))
    return monthly.select(
        "order_month", "revenue", previous.alias("prev_month_revenue")
    ).select(
        "order_month",
        "revenue",
        "prev_month_revenue",
        pct(F.col("revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")).alias(
            "mom_growth_pct"
        ),
    ).orderBy("order_month")


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS ({_MONTHLY_SQL}),
g AS (SELECT order_month, revenue, LAG(revenue) OVER (ORDER BY order_month) AS prev FROM m)
SELECT order_month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       {pct_sql('revenue - prev', 'prev', n_scale=2, d_scale=2)} AS mom_growth_pct
FROM g ORDER BY order_month
"""


def cumulative_revenue(shop: Shop) -> DataFrame:
    """Monthly realised revenue with its running total, never reset."""
    monthly = _monthly(shop).select("order_month", money("revenue").alias("revenue"))
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month", "revenue", money(F.sum("revenue").over(upto)).alias("cumulative_revenue")
    ).orderBy("order_month")


CUMULATIVE_REVENUE_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT order_month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS cumulative_revenue
FROM m ORDER BY order_month
"""


def monthly_avg_order_value(shop: Shop) -> DataFrame:
    """Mean realised line amount per order month (per line, not per order)."""
    return _monthly(shop).select(
        "order_month", ratio("revenue", "priced_lines", 2).alias("avg_order_value")
    ).orderBy("order_month")


MONTHLY_AVG_ORDER_VALUE_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT order_month, {ratio_sql('revenue', 'priced_lines', 2, n_scale=2)} AS avg_order_value
FROM m ORDER BY order_month
"""


def yearly_revenue(shop: Shop) -> DataFrame:
    """Realised revenue and realised lines per calendar year."""
    rolled = priced_rollup(
        realised_lines(shop.orders), shop.products, [F.year("order_date").alias("order_year")]
    )
    return rolled.groupBy("order_year").agg(
        money(F.sum("amount")).alias("realised_revenue"),
        F.sum("lines").alias("total_orders"),
    ).orderBy("order_year")


YEARLY_REVENUE_SQL = f"""
SELECT CAST(year(l.order_date) AS INTEGER) AS order_year,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS realised_revenue,
       CAST(COUNT(*) AS BIGINT) AS total_orders
FROM shop_order_lines l JOIN shop_products p USING (product_id)
WHERE {REALISED_SQL.replace('status', 'l.status')}
GROUP BY 1 ORDER BY 1
"""


def seasonal_revenue(shop: Shop) -> DataFrame:
    """Realised lines, revenue and mean line amount per calendar month, with
    all years pooled, under the full English month name."""
    rolled = priced_rollup(
        realised_lines(shop.orders), shop.products, [F.month("order_date").alias("month_number")]
    )
    per_month = rolled.groupBy("month_number").agg(
        F.sum("lines").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.sum("priced_lines").alias("priced_lines"),
    )
    return per_month.select(
        F.date_format(F.make_date(F.lit(2000), "month_number", F.lit(1)), "MMMM").alias("month_name"),
        "month_number",
        "orders",
        money("revenue").alias("revenue"),
        ratio("revenue", "priced_lines", 2).alias("aov"),
    ).orderBy("month_number")


SEASONAL_REVENUE_SQL = f"""
WITH m AS (
  SELECT CAST(month(l.order_date) AS INTEGER) AS month_number, COUNT(*) AS orders,
         SUM(l.quantity * p.price) AS revenue, COUNT(l.quantity * p.price) AS priced_lines
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  WHERE {REALISED_SQL.replace('status', 'l.status')}
  GROUP BY 1)
SELECT monthname(make_date(2000, month_number, 1)) AS month_name, month_number,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {ratio_sql('revenue', 'priced_lines', 2, n_scale=2)} AS aov
FROM m ORDER BY month_number
"""


def financial_impact_bad_orders(shop: Shop) -> DataFrame:
    """Three metric rows over lines with a known product: realised revenue,
    revenue lost to cancelled or returned lines, and the lost share of all
    line amounts (NULL-status lines count in that total)."""
    lines = shop.orders.select(
        "product_id", "quantity", is_realised().alias("_real"), is_bad().alias("_bad")
    )
    rolled = priced_rollup(lines, shop.products, ["_real", "_bad"])
    totals = rolled.agg(
        F.sum(F.when(F.col("_real"), F.col("amount"))).alias("realised"),
        F.sum(F.when(F.col("_bad"), F.col("amount"))).alias("lost"),
        F.sum(F.when(F.col("_bad"), F.col("amount")).otherwise(F.lit(0))).alias("lost_or_zero"),
        F.sum("amount").alias("total"),
    )
    metrics = totals.select(
        F.array(
            F.struct(F.lit("Total Realised Revenue").alias("metric"), money("realised").alias("value")),
            F.struct(
                F.lit("Revenue Lost to Returns/Cancellations").alias("metric"),
                money("lost").alias("value"),
            ),
            F.struct(
                F.lit("Percentage Lost").alias("metric"),
                pct(F.coalesce(F.col("lost_or_zero"), F.lit(0)), F.col("total")).alias("value"),
            ),
        ).alias("m")
    )
    return metrics.select(F.inline("m"))


FINANCIAL_IMPACT_BAD_ORDERS_SQL = f"""
WITH j AS (SELECT l.status, l.quantity * p.price AS amount
           FROM shop_order_lines l JOIN shop_products p USING (product_id)),
t AS (SELECT SUM(CASE WHEN {REALISED_SQL} THEN amount END) AS realised,
             SUM(CASE WHEN {BAD_SQL} THEN amount END) AS lost,
             COALESCE(SUM(CASE WHEN {BAD_SQL} THEN amount ELSE 0 END), 0) AS lost0,
             SUM(amount) AS total FROM j)
SELECT 'Total Realised Revenue' AS metric, CAST(realised AS DECIMAL(38,2)) AS value FROM t
UNION ALL
SELECT 'Revenue Lost to Returns/Cancellations', CAST(lost AS DECIMAL(38,2)) FROM t
UNION ALL
SELECT 'Percentage Lost', {pct_sql('lost0', 'total', n_scale=2, d_scale=2)} FROM t
"""


def monthly_kpi_trend(shop: Shop) -> DataFrame:
    """Per order month: all lines, bad lines and their rate (no join); realised
    lines with a known product and their revenue; distinct realised buyers."""
    counts = shop.orders.groupBy(month_start("order_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(is_bad()).alias("bad_orders"),
        F.count_distinct(F.when(is_realised(), F.col("customer_id"))).alias("active_customers"),
    ).select(month_label("_month").alias("order_month"), "total_orders", "bad_orders", "active_customers")
    sales = _monthly(shop)
    return counts.join(sales, "order_month", "left").select(
        "order_month",
        "total_orders",
        "bad_orders",
        pct("bad_orders", "total_orders").alias("bad_rate_pct"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("realised_orders"),
        money("revenue").alias("realised_revenue"),
        "active_customers",
    ).orderBy("order_month")


MONTHLY_KPI_TREND_SQL = f"""
WITH c AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, COUNT(*) AS total_orders,
         COUNT(*) FILTER (WHERE {BAD_SQL}) AS bad_orders,
         COUNT(DISTINCT CASE WHEN {REALISED_SQL} THEN customer_id END) AS active_customers
  FROM shop_order_lines GROUP BY 1),
m AS ({_MONTHLY_SQL})
SELECT c.order_month, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(bad_orders AS BIGINT) AS bad_orders,
       {pct_sql('bad_orders', 'total_orders')} AS bad_rate_pct,
       CAST(COALESCE(m.lines, 0) AS BIGINT) AS realised_orders,
       CAST(m.revenue AS DECIMAL(38,2)) AS realised_revenue,
       CAST(active_customers AS BIGINT) AS active_customers
FROM c LEFT JOIN m USING (order_month) ORDER BY c.order_month
"""


def _monthly_category(shop: Shop) -> DataFrame:
    """Realised lines, units and unrounded revenue per month start
    (``_month``) and category name."""
    rolled = priced_rollup(
        realised_lines(shop.orders),
        shop.products,
        [month_start("order_date").alias("_month")],
        product_columns=["category_id"],
    )
    per_category = rolled.groupBy("_month", "category_id").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("amount").alias("revenue")
    )
    named = per_category.join(shop.categories.select("category_id", "category_name"), "category_id")
    return named.groupBy("_month", "category_name").agg(
        F.sum("lines").alias("orders"),
        F.sum("units").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
    )


def monthly_category_revenue(shop: Shop) -> DataFrame:
    """Realised lines, units and revenue per order month and category name
    (names compared exactly; category ids sharing a name merge)."""
    return _monthly_category(shop).select(
        month_label("_month").alias("order_month"),
        "category_name",
        "orders",
        "units_sold",
        money("revenue").alias("realised_revenue"),
    ).orderBy("order_month", "category_name")


def category_revenue_growth(shop: Shop) -> DataFrame:
    """Month-over-month growth of realised revenue per category name.

    ``prev_month_revenue`` is the category's revenue in the immediately
    preceding calendar month, NULL when it had no realised sale then, so a
    category that pauses restarts without a growth figure instead of being
    compared with an older month. ``mom_growth_pct`` is the exact growth
    percentage, NULL when the previous revenue is NULL or 0.

    The window runs per category over the (month, category) grid, which is
    already aggregated and grows with the calendar, not with the lines.
    """
    monthly = _monthly_category(shop).select(
        "_month", "category_name", money("revenue").alias("realised_revenue")
    )
    by_category = Window.partitionBy("category_name").orderBy("_month")
    previous = F.when(
        F.lag("_month").over(by_category) == F.add_months("_month", -1),
        F.lag("realised_revenue").over(by_category),
    )
    return (
        monthly.withColumn("prev_month_revenue", previous)
        .select(
            month_label("_month").alias("order_month"),
            "category_name",
            "realised_revenue",
            "prev_month_revenue",
            pct(F.col("realised_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")).alias(
                "mom_growth_pct"
            ),
        )
        .orderBy("order_month", "category_name")
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT strftime(l.order_date, '%Y-%m') AS order_month, c.category_name,
       CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS realised_revenue
FROM shop_order_lines l JOIN shop_products p USING (product_id)
JOIN shop_categories c ON c.category_id = p.category_id
WHERE {REALISED_SQL.replace('status', 'l.status')}
GROUP BY 1, 2 ORDER BY 1, 2
"""


CATEGORY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, c.category_name,
                  SUM(l.quantity * p.price) AS revenue
           FROM shop_order_lines l JOIN shop_products p USING (product_id)
           JOIN shop_categories c ON c.category_id = p.category_id
           WHERE {REALISED_SQL.replace('status', 'l.status')}
           GROUP BY 1, 2),
g AS (SELECT a.month, a.category_name, a.revenue, b.revenue AS prev
      FROM m a LEFT JOIN m b ON b.category_name IS NOT DISTINCT FROM a.category_name
                             AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
SELECT strftime(month, '%Y-%m') AS order_month, category_name,
       CAST(revenue AS DECIMAL(38,2)) AS realised_revenue,
       CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       {pct_sql('revenue - prev', 'prev', n_scale=2, d_scale=2)} AS mom_growth_pct
FROM g ORDER BY 1, 2
"""


# Lower bounds of the order-value bands, in currency units; values below the
# first bound (refunds and corrections) form their own band.
ORDER_VALUE_BAND_FLOORS = (0, 50, 100, 250, 500, 1000, 2500, 5000, 10000)
BELOW_FIRST_BAND = "below 0"


def _band_label(i: int) -> str:
    floors = ORDER_VALUE_BAND_FLOORS
    if i + 1 < len(floors):
        return f"{floors[i]}-{floors[i + 1]}"
    return f"{floors[i]} and above"


def customer_order_value_bands(shop: Shop) -> DataFrame:
    """Orders, buyers and realised revenue per band of order value.

    An order is the realised lines sharing an order id and customer, and its
    value is the sum of their priced amounts (lines of unknown products drop
    out, as everywhere; an order with no priced line has no value and no
    band). Bands are ``[floor, next floor)`` over
    :data:`ORDER_VALUE_BAND_FLOORS`. The line-grain average order value
    cannot show this spread. ``customers`` counts distinct buyers with an
    order in the band, ``revenue_share_pct`` the band's share of all banded
    revenue. Only bands with orders appear, lowest first.

    Lines are priced where they are (the product table is broadcast when
    its measured size allows) and order totals are formed in one shuffle on
    the order key, combined map-side. Pre-summing per order and product
    first, as other reports do, would add a shuffle without shrinking the
    data, since an order holds few lines per product.
    """
    keys = ["order_id", "customer_id"]
    priced = realised_lines(shop.orders).join(shop.products.select("product_id", "price"), "product_id")
    orders = (
        priced.groupBy(*keys)
        .agg(F.sum(F.col("quantity") * F.col("price")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    band = F.lit(-1)
    for i, floor in enumerate(ORDER_VALUE_BAND_FLOORS):
        band = F.when(F.col("value") >= floor, F.lit(i)).otherwise(band)
    per_buyer = (
        orders.withColumn("_band", band)
        .groupBy("_band", "customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    )
    bands = per_buyer.groupBy("_band").agg(
        F.sum("orders").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.sum("value").alias("revenue"),
    )
    label = F.lit(BELOW_FIRST_BAND)
    for i in range(len(ORDER_VALUE_BAND_FLOORS)):
        label = F.when(F.col("_band") == i, F.lit(_band_label(i))).otherwise(label)
    # At most one row per band: the overall total is a window over a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return bands.select(
        label.alias("value_band"),
        "orders",
        "customers",
        money("revenue").alias("realised_revenue"),
        ratio("revenue", "orders", 2).alias("avg_order_value"),
        F.when(total != 0, pct("revenue", total)).alias("revenue_share_pct"),
        "_band",
    ).orderBy("_band").drop("_band")


def _band_case_sql() -> str:
    floors = ORDER_VALUE_BAND_FLOORS
    whens = " ".join(
        f"WHEN value >= {floors[i]} THEN {i}" for i in reversed(range(len(floors)))
    )
    labels = " ".join(f"WHEN {i} THEN '{_band_label(i)}'" for i in range(len(floors)))
    return f"CASE {whens} ELSE -1 END", f"CASE band {labels} ELSE '{BELOW_FIRST_BAND}' END"


CUSTOMER_ORDER_VALUE_BANDS_SQL = f"""
WITH o AS (SELECT l.order_id, l.customer_id, SUM(l.quantity * p.price) AS value
           FROM shop_order_lines l JOIN shop_products p USING (product_id)
           WHERE {REALISED_SQL.replace('status', 'l.status')}
           GROUP BY l.order_id, l.customer_id),
b AS (SELECT {_band_case_sql()[0]} AS band, customer_id, value FROM o WHERE value IS NOT NULL),
g AS (SELECT band, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers, SUM(value) AS revenue
      FROM b GROUP BY band)
SELECT {_band_case_sql()[1]} AS value_band, orders, customers,
       CAST(revenue AS DECIMAL(38,2)) AS realised_revenue,
       {ratio_sql('revenue', 'orders', 2, n_scale=2)} AS avg_order_value,
       {pct_sql('revenue', 'SUM(revenue) OVER ()', n_scale=2, d_scale=2)} AS revenue_share_pct
FROM g ORDER BY band
"""


def revenue_by_arrival_month(shop: Shop) -> DataFrame:
    """How much of each order month's revenue was known by each later month, as
    late lines arrived, to judge when a month is final.

    Realised lines with a known product are summed by the months of their order
    and of their arrival (``ingested_at``). ``revenue_known`` adds up what had
    arrived by then; ``known_pct`` is its share of the month's whole revenue.
    """
    priced = realised_lines(shop.orders).join(shop.products.select("product_id", "price"), "product_id")
    arrived = priced.groupBy(month_start("order_date").alias("_month"), month_start("ingested_at").alias("_arrival")).agg(
        F.count(F.lit(1)).alias("lines_arrived"), money(F.sum(F.col("price") * F.col("quantity"))).alias("revenue_arrived")
    )
    # One row for each two months: small enough for a window per order month.
    month = Window.partitionBy("_month")
    so_far = month.orderBy("_arrival").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum("revenue_arrived").over(so_far)
    return arrived.select(
        month_label("_month").alias("order_month"),
        month_label("_arrival").alias("arrival_month"),
        "lines_arrived",
        "revenue_arrived",
        money(known).alias("revenue_known"),
        pct(known, F.sum("revenue_arrived").over(month)).alias("known_pct"),
    ).orderBy("order_month", "arrival_month")


REVENUE_BY_ARRIVAL_MONTH_SQL = f"""
WITH m AS (SELECT strftime(l.order_date, '%Y-%m') AS order_month, strftime(l.ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month,
                  COUNT(*) AS lines, SUM(l.quantity * p.price) AS revenue
           FROM shop_order_lines l JOIN shop_products p USING (product_id)
           WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1, 2),
k AS (SELECT *, SUM(revenue) OVER (PARTITION BY order_month ORDER BY arrival_month) AS known,
             SUM(revenue) OVER (PARTITION BY order_month) AS total FROM m)
SELECT order_month, arrival_month, CAST(lines AS BIGINT) AS lines_arrived, CAST(revenue AS DECIMAL(38,2)) AS revenue_arrived,
       CAST(known AS DECIMAL(38,2)) AS revenue_known, {pct_sql('known', 'total', n_scale=2, d_scale=2)} AS known_pct
FROM k ORDER BY order_month, arrival_month
"""
