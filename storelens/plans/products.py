"""Product reports: best sellers, categories, ABC classes, stock risk, baskets.

Per-product figures come from lines pre-summed per product before the
product join (:func:`priced_rollup`), which makes the hot product a single
row at the join. Category names are attached last; the category table is a
small dimension that Spark broadcasts on its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import pct, pct_sql, ratio, ratio_sql
from storelens.model import BAD_SQL, REALISED_SQL, Shop, is_bad, is_realised, realised_lines
from storelens.operators.pairs import item_pairs
from storelens.operators.ranking import running_total
from storelens.operators.rollups import money, priced_rollup
from storelens.session import checkpoint_dir

# ABC classes by cumulative share of realised revenue (upper bounds, inclusive).
ABC_A = "A (Top 80%)"
ABC_B = "B (80-95%)"
ABC_C = "C (Bottom 5%)"

# Upper bounds of the A and B classes as fractions of revenue (80%, 95%).
ABC_A_SHARE = (4, 5)
ABC_B_SHARE = (19, 20)

# Stock-status thresholds in days of average demand, and the fewest days of
# sales a product needs before it is rated.
CRITICAL_DAYS = 7
REORDER_DAYS = 14
MIN_ACTIVE_DAYS = 30

# Inventory stock-status labels; the dashes are U+2013 EN DASH.
STOCK_CRITICAL = "CRITICAL – Order now!"
STOCK_WARNING = "Warning – Reorder soon"
STOCK_OK = "OK"


# Parts that a product's orders or buyers are dealt into where one product can have very many.
SHARES = 16

# Companions of a product that travel in one row, at most.
LISTED = 16

# Customers whose suggestions one task ranks, about. Unpacked lists need many times the memory that they have when sent.
CUSTOMERS_A_PART = 20_000

# Bought products above which a customer's suggestions are dealt into parts, one for about as many.
MANY_BOUGHT = 1000


def _product_sales(shop: Shop) -> DataFrame:
    """Per product with a realised line: lines, units, amount, first and last
    order dates, and the product's own columns."""
    return priced_rollup(
        realised_lines(shop.orders),
        shop.products,
        extra_aggs=[
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        ],
        product_columns=["product_name", "category_id", "stock"],
    )


def _categories(shop: Shop) -> DataFrame:
    return shop.categories.select("category_id", "category_name")


def top_products(shop: Shop, n: int | None = 10) -> DataFrame:
    """The ``n`` products with the highest realised revenue (ties by id)."""
    ranked = (
        _product_sales(shop)
        .join(_categories(shop), "category_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("units").alias("units_sold"),
            money("amount").alias("realised_revenue"),
        )
        .orderBy(F.desc_nulls_last("realised_revenue"), F.asc("product_id"))
    )
    return ranked.limit(n) if n is not None else ranked


TOP_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, c.category_name, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS realised_revenue
FROM shop_order_lines l JOIN shop_products p USING (product_id)
JOIN shop_categories c ON c.category_id = p.category_id
WHERE {REALISED_SQL.replace('status', 'l.status')}
GROUP BY p.product_id, p.product_name, c.category_name
ORDER BY realised_revenue DESC NULLS LAST, p.product_id LIMIT 10
"""


def category_performance(shop: Shop) -> DataFrame:
    """Per category name: products with a realised sale, units, revenue."""
    per_name = (
        _product_sales(shop)
        .join(_categories(shop), "category_id")
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("products_in_category"),
            F.sum("units").alias("units_sold"),
            money(F.sum("amount")).alias("realised_revenue"),
        )
    )
    return per_name.orderBy(F.desc_nulls_last("realised_revenue"), F.asc("category_name"))


CATEGORY_PERFORMANCE_SQL = f"""
SELECT c.category_name, CAST(COUNT(DISTINCT p.product_id) AS BIGINT) AS products_in_category,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS realised_revenue
FROM shop_order_lines l JOIN shop_products p USING (product_id)
JOIN shop_categories c ON c.category_id = p.category_id
WHERE {REALISED_SQL.replace('status', 'l.status')}
GROUP BY c.category_name ORDER BY realised_revenue DESC NULLS LAST, c.category_name
"""


def top_products_per_category(shop: Shop, k: int = 3) -> DataFrame:
    """Products ranked by realised revenue within each category name, keeping
    ranks 1 to ``k`` with ties (so a category can list more than ``k``)."""
    revenue = (
        _product_sales(shop)
        .join(_categories(shop), "category_id")
        .select("category_name", "product_id", "product_name", money("amount").alias("revenue"))
    )
    within = Window.partitionBy("category_name").orderBy(F.desc_nulls_last("revenue"))
    ranked = revenue.withColumn("rank_in_category", F.rank().over(within))
    return ranked.where(F.col("rank_in_category") <= k).orderBy(
        "category_name", "rank_in_category", "product_id"
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (
  SELECT c.category_name, p.product_id, p.product_name, SUM(l.quantity * p.price) AS revenue
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  JOIN shop_categories c ON c.category_id = p.category_id
  WHERE {REALISED_SQL.replace('status', 'l.status')}
  GROUP BY c.category_name, p.product_id, p.product_name),
k AS (SELECT *, RANK() OVER (PARTITION BY category_name ORDER BY revenue DESC NULLS LAST) AS rk FROM r)
SELECT category_name, product_id, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(rk AS INTEGER) AS rank_in_category
FROM k WHERE rk <= 3 ORDER BY category_name, rank_in_category, product_id
"""


def never_ordered_products(shop: Shop) -> DataFrame:
    """Products with a known category that appear on no line of any status."""
    ordered = shop.orders.select("product_id").distinct()
    return (
        shop.products.select("product_id", "product_name", "category_id", "price", "stock")
        .join(_categories(shop), "category_id")
        .join(ordered, "product_id", "left_anti")
        .select("product_id", "product_name", "category_name", "price", "stock")
        .orderBy(F.desc_nulls_last("stock"), F.asc("product_id"))
    )


NEVER_ORDERED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, c.category_name, p.price, p.stock
FROM shop_products p JOIN shop_categories c ON c.category_id = p.category_id
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines l WHERE l.product_id = p.product_id)
ORDER BY p.stock DESC NULLS LAST, p.product_id
"""


def low_stock_demand(shop: Shop, max_stock: int = 50, n: int | None = 15) -> DataFrame:
    """Products with stock below ``max_stock`` and a realised line, ranked by
    all-time realised units per unit of stock (zero stock gives NULL, last)."""
    units = realised_lines(shop.orders).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    low = shop.products.where(F.col("stock") < max_stock).select("product_id", "product_name", "stock")
    ranked = (
        low.join(units, "product_id")
        .select(
            "product_id",
            "product_name",
            F.col("stock").alias("current_stock"),
            F.col("units").alias("units_sold_all_time"),
            ratio("units", "stock", 2).alias("demand_to_stock_ratio"),
        )
        .orderBy(F.desc_nulls_last("demand_to_stock_ratio"), F.asc("product_id"))
    )
    return ranked.limit(n) if n is not None else ranked


LOW_STOCK_DEMAND_SQL = f"""
WITH u AS (SELECT product_id, SUM(quantity) AS units FROM shop_order_lines
           WHERE {REALISED_SQL} GROUP BY 1)
SELECT p.product_id, p.product_name, p.stock AS current_stock,
       CAST(u.units AS BIGINT) AS units_sold_all_time,
       {ratio_sql('u.units', 'p.stock', 2)} AS demand_to_stock_ratio
FROM shop_products p JOIN u USING (product_id)
WHERE p.stock < 50
ORDER BY demand_to_stock_ratio DESC NULLS LAST, p.product_id LIMIT 15
"""


def _share_at_most(running: Column, total: Column, num: int, den: int) -> Column:
    """``running / total <= num / den`` compared exactly (no division)."""
    return F.when(total > 0, running * den <= total * num).when(
        total < 0, running * den >= total * num
    )


def product_abc_classification(shop: Shop, a: tuple = ABC_A_SHARE, b: tuple = ABC_B_SHARE) -> DataFrame:
    """Pareto class of every sold product with a known category, from its
    cumulative share of realised revenue in descending revenue order (ties
    by id): share <= 80% is A, <= 95% is B, else C. ``a`` and ``b`` are the
    bounds as fractions."""
    return _abc_of_products(_product_sales(shop), shop, a, b)


def _abc_of_products(product_sales: DataFrame, shop: Shop, a: tuple, b: tuple) -> DataFrame:
    """The ABC classes from per-product sales shaped like :func:`_product_sales`."""
    sales = (
        product_sales
        .join(_categories(shop), "category_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            money("amount").alias("revenue"),
            F.col("units").alias("units_sold"),
        )
    )
    return running_total(sales, "revenue", "product_id").select(
        "product_id",
        "product_name",
        "category_name",
        "revenue",
        "units_sold",
        *_abc_columns(a, b),
    )


def _abc_columns(a: tuple, b: tuple) -> list[Column]:
    """``cumulative_pct`` and ``abc_class`` from the ``_running`` and ``_total``
    revenue, with class bounds ``a`` and ``b`` as fractions."""
    running, total = F.col("_running"), F.col("_total")
    klass = (
        F.when(_share_at_most(running, total, *a), F.lit(ABC_A))
        .when(_share_at_most(running, total, *b), F.lit(ABC_B))
        .otherwise(F.lit(ABC_C))
    )
    return [F.when(total != 0, pct(running, total)).alias("cumulative_pct"), klass.alias("abc_class")]


def category_abc_classification(shop: Shop, a: tuple = ABC_A_SHARE, b: tuple = ABC_B_SHARE) -> DataFrame:
    """Pareto class of every category with a realised sale, for assortment
    reviews at category level.

    Categories are grouped by name, like the other category reports, and
    ordered by realised revenue descending (ties by name); the class bounds
    are those of :func:`product_abc_classification`. ``products_sold`` counts
    the category's products with a realised line.
    """
    sales = (
        _product_sales(shop)
        .join(_categories(shop), "category_id")
        .groupBy("category_name")
        .agg(
            F.sum("amount").alias("_amount"),
            F.sum("units").alias("units_sold"),
            F.count(F.lit(1)).alias("products_sold"),
        )
        .select("category_name", money("_amount").alias("revenue"), "units_sold", "products_sold")
    )
    # Categories are few, so a plain window will do.
    order = Window.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category_name")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = sales.select("*", F.sum("revenue").over(order).alias("_running"), F.sum("revenue").over(Window.partitionBy()).alias("_total"))
    return ordered.select(
        "category_name", "revenue", "units_sold", "products_sold", *_abc_columns(a, b)
    )


PRODUCT_ABC_CLASSIFICATION_SQL = f"""
WITH r AS (
  SELECT p.product_id, p.product_name, c.category_name, SUM(l.quantity * p.price) AS revenue,
         SUM(l.quantity) AS units
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  JOIN shop_categories c ON c.category_id = p.category_id
  WHERE {REALISED_SQL.replace('status', 'l.status')}
  GROUP BY p.product_id, p.product_name, c.category_name),
s AS (SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST, product_id
                                   ROWS UNBOUNDED PRECEDING) AS running,
             SUM(revenue) OVER () AS total FROM r)
SELECT product_id, product_name, category_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(units AS BIGINT) AS units_sold,
       {pct_sql('running', 'total', n_scale=2, d_scale=2)} AS cumulative_pct,
       CASE WHEN total > 0 AND running * 5 <= total * 4 THEN 'A (Top 80%)'
            WHEN total < 0 AND running * 5 >= total * 4 THEN 'A (Top 80%)'
            WHEN total > 0 AND running * 20 <= total * 19 THEN 'B (80-95%)'
            WHEN total < 0 AND running * 20 >= total * 19 THEN 'B (80-95%)'
            ELSE 'C (Bottom 5%)' END AS abc_class
FROM s
"""


CATEGORY_ABC_CLASSIFICATION_SQL = f"""
WITH p AS (
  SELECT c.category_name, p.product_id, SUM(l.quantity * p.price) AS revenue, SUM(l.quantity) AS units
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  JOIN shop_categories c ON c.category_id = p.category_id
  WHERE {REALISED_SQL.replace('status', 'l.status')}
  GROUP BY c.category_name, p.product_id),
r AS (SELECT category_name, SUM(revenue) AS revenue, SUM(units) AS units, COUNT(*) AS products
      FROM p GROUP BY category_name),
s AS (SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST, category_name NULLS FIRST
                                   ROWS UNBOUNDED PRECEDING) AS running,
             SUM(revenue) OVER () AS total FROM r)
SELECT category_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(units AS BIGINT) AS units_sold,
       products AS products_sold,
       {pct_sql('running', 'total', n_scale=2, d_scale=2)} AS cumulative_pct,
       CASE WHEN total > 0 AND running * 5 <= total * 4 THEN 'A (Top 80%)'
            WHEN total < 0 AND running * 5 >= total * 4 THEN 'A (Top 80%)'
            WHEN total > 0 AND running * 20 <= total * 19 THEN 'B (80-95%)'
            WHEN total < 0 AND running * 20 >= total * 19 THEN 'B (80-95%)'
            ELSE 'C (Bottom 5%)' END AS abc_class
FROM s
"""

def inventory_risk(
    shop: Shop,
    critical_days: int = CRITICAL_DAYS,
    reorder_days: int = REORDER_DAYS,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Stock status of products sold over more than ``min_active_days`` days,
    from their average daily realised demand: stock below ``critical_days`` of
    demand is critical, below ``reorder_days`` a warning, else OK."""
    return _inventory_of_products(_product_sales(shop), critical_days, reorder_days, min_active_days)


def _inventory_of_products(
    product_sales: DataFrame, critical_days: int, reorder_days: int, min_active_days: int
) -> DataFrame:
    """The stock statuses from per-product sales shaped like :func:`_product_sales`."""
    sales = product_sales.withColumn(
        "_days", F.datediff("last_order_date", "first_order_date") + 1
    ).where(F.col("_days") > min_active_days)
    units, days, stock = F.col("units"), F.col("_days"), F.col("stock")
    reorder = ratio(units * reorder_days, days, 0)
    critical = ratio(units * critical_days, days, 0)
    status = (
        F.when(stock < critical, F.lit(STOCK_CRITICAL))
        .when(stock < reorder, F.lit(STOCK_WARNING))
        .otherwise(F.lit(STOCK_OK))
    )
    return sales.select(
        "product_id",
        "product_name",
        stock.alias("current_stock"),
        ratio(units, days, 2).alias("avg_daily_demand"),
        reorder.alias("suggested_reorder_point"),
        status.alias("stock_status"),
    )


INVENTORY_RISK_SQL = f"""
WITH d AS (
  SELECT product_id, SUM(quantity) AS demand,
         date_diff('day', MIN(order_date), MAX(order_date)) + 1 AS days
  FROM shop_order_lines l WHERE {REALISED_SQL} AND product_id IN (SELECT product_id FROM shop_products)
  GROUP BY 1),
k AS (SELECT p.product_id, p.product_name, p.stock, d.demand, d.days,
             {ratio_sql('14 * d.demand', 'd.days', 0)} AS reorder,
             {ratio_sql('7 * d.demand', 'd.days', 0)} AS critical
      FROM d JOIN shop_products p USING (product_id) WHERE d.days > 30)
SELECT product_id, product_name, stock AS current_stock,
       {ratio_sql('demand', 'days', 2)} AS avg_daily_demand, reorder AS suggested_reorder_point,
       CASE WHEN stock < critical THEN '{STOCK_CRITICAL}' WHEN stock < reorder THEN '{STOCK_WARNING}'
            ELSE 'OK' END AS stock_status
FROM k
"""


def basket_affinity(shop: Shop) -> DataFrame:
    """How often two products share an order on realised lines, per pair of
    product names (lower product id's name first); no support or lift."""
    names = shop.products.select("product_id", "product_name")
    pairs = item_pairs(realised_lines(shop.orders).select("order_id", "product_id"))
    named = (
        pairs.join(names.withColumnsRenamed({"product_id": "item_a", "product_name": "name_a"}), "item_a")
        .join(names.withColumnsRenamed({"product_id": "item_b", "product_name": "name_b"}), "item_b")
    )
    return named.groupBy("name_a", "name_b").agg(
        F.sum("pairs").cast("bigint").alias("co_occurrence_count")
    ).orderBy(F.desc("co_occurrence_count"), "name_a", "name_b")


BASKET_AFFINITY_SQL = f"""
WITH r AS (SELECT l.order_id, l.product_id, p.product_name FROM shop_order_lines l
           JOIN shop_products p USING (product_id) WHERE {REALISED_SQL.replace('status', 'l.status')})
SELECT a.product_name AS name_a, b.product_name AS name_b, CAST(COUNT(*) AS BIGINT) AS co_occurrence_count
FROM r a JOIN r b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY co_occurrence_count DESC, name_a, name_b
"""


def repeat_rate_by_category(shop: Shop) -> DataFrame:
    """Per category name: buyers, buyer/category pairs with more than one
    distinct realised order, and the repeat rate (over 100 when category ids
    share a name).

    A pair has more than one distinct order exactly when its smallest and
    largest order ids differ, so the pairs are found with a min/max aggregate
    that combines map-side in one shuffle, rather than by counting distinct
    orders per pair.
    """
    lines = realised_lines(shop.orders).select("customer_id", "order_id", "product_id")
    per_pair = (
        lines.join(shop.products.select("product_id", "category_id"), "product_id")
        .groupBy("customer_id", "category_id")
        .agg(F.min("order_id").alias("_first"), F.max("order_id").alias("_last"))
    )
    per_name = per_pair.join(_categories(shop), "category_id").groupBy("category_name").agg(
        F.count_distinct("customer_id").alias("total_buyers"),
        F.count_if(F.col("_last") > F.col("_first")).alias("repeat_buyers"),
    )
    return per_name.select(
        "category_name",
        "total_buyers",
        "repeat_buyers",
        pct("repeat_buyers", "total_buyers").alias("repeat_rate_pct"),
    ).orderBy("category_name")


REPEAT_RATE_BY_CATEGORY_SQL = f"""
WITH pc AS (
  SELECT l.customer_id, p.category_id, COUNT(DISTINCT l.order_id) AS n
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1, 2),
g AS (SELECT c.category_name, COUNT(DISTINCT pc.customer_id) AS total_buyers,
             COUNT(*) FILTER (WHERE pc.n > 1) AS repeat_buyers
      FROM pc JOIN shop_categories c ON c.category_id = pc.category_id GROUP BY 1)
SELECT category_name, CAST(total_buyers AS BIGINT) AS total_buyers,
       CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       {pct_sql('repeat_buyers', 'total_buyers')} AS repeat_rate_pct
FROM g ORDER BY category_name
"""


def product_profile(shop: Shop) -> DataFrame:
    """One row per product: lines of any status, bad lines and rate, realised
    units and revenue, ABC class and stock status (NULL where the product is
    absent from those reports).

    The order lines are aggregated once per product, over every status, and
    that per-product table (one row per product) is checkpointed. The ABC
    classes and stock statuses are computed from its realised figures, so the
    lines are read once rather than once per part of the profile.
    """
    realised = is_realised()
    per_product = (
        shop.orders.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_all"),
            F.count_if(is_bad()).alias("_bad"),
            F.count_if(realised).alias("lines"),
            F.sum(F.when(realised, F.col("quantity"))).alias("units"),
            F.count(F.when(realised, F.col("quantity"))).alias("_quantities"),
            F.min(F.when(realised, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(realised, F.col("order_date"))).alias("last_order_date"),
        )
        .join(shop.products.select("product_id", "product_name", "category_id", "price", "stock"), "product_id")
    )
    checkpoint_dir(shop.orders.sparkSession)
    per_product = per_product.checkpoint(eager=True)
    # The same rows and columns as _product_sales: products with a realised line.
    sales = per_product.where(F.col("lines") > 0).select(
        "product_id",
        "lines",
        "units",
        "first_order_date",
        "last_order_date",
        "price",
        "product_name",
        "category_id",
        "stock",
        (F.col("price") * F.col("units")).alias("amount"),
        F.when(F.col("price").isNotNull(), F.col("_quantities")).otherwise(F.lit(0)).alias("priced_lines"),
    )
    abc = _abc_of_products(sales, shop, ABC_A_SHARE, ABC_B_SHARE).select("product_id", "abc_class")
    stock = _inventory_of_products(sales, CRITICAL_DAYS, REORDER_DAYS, MIN_ACTIVE_DAYS).select("product_id", "stock_status")
    joined = (
        shop.products.select("product_id", "product_name", "price")
        .join(per_product.select("product_id", "_all", "_bad", "lines", "units"), "product_id", "left")
        .join(abc, "product_id", "left")
        .join(stock, "product_id", "left")
    )
    all_lines = F.coalesce(F.col("_all"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("_bad"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "product_name",
        all_lines.alias("total_orders"),
        bad.alias("bad_orders"),
        pct(bad, all_lines).alias("bad_rate_pct"),
        F.col("units").alias("units_sold"),
        money(F.when(F.col("lines") > 0, F.col("price") * F.col("units"))).alias("realised_revenue"),
        "abc_class",
        "stock_status",
    )


PRODUCT_PROFILE_SQL = f"""
WITH a AS (SELECT product_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE {BAD_SQL}) AS bad,
                  SUM(CASE WHEN {REALISED_SQL} THEN quantity END) AS units
           FROM shop_order_lines GROUP BY 1),
abc AS ({PRODUCT_ABC_CLASSIFICATION_SQL}),
inv AS ({INVENTORY_RISK_SQL})
SELECT p.product_id, p.product_name, CAST(COALESCE(a.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(a.bad, 0) AS BIGINT) AS bad_orders,
       {pct_sql('COALESCE(a.bad, 0)', 'COALESCE(a.n, 0)')} AS bad_rate_pct,
       CAST(a.units AS BIGINT) AS units_sold,
       CAST(a.units * p.price AS DECIMAL(38,2)) AS realised_revenue,
       abc.abc_class, inv.stock_status
FROM shop_products p LEFT JOIN a ON a.product_id = p.product_id
LEFT JOIN abc ON abc.product_id = p.product_id LEFT JOIN inv ON inv.product_id = p.product_id
"""


def _baskets(shop: Shop) -> DataFrame:
    """The distinct known products on each order's realised lines."""
    known = shop.products.select("product_id").distinct()
    lines = realised_lines(shop.orders).join(known, "product_id", "left_semi").select("order_id", "product_id")
    # Few lines repeat: dealt out first, they are compared in small parts, not all that a task has read.
    return lines.repartition("order_id", "product_id").distinct()


def _bought_together(items: DataFrame, min_orders: int) -> tuple[DataFrame, DataFrame]:
    """Products in at least ``min_orders`` baskets, with their number, and the
    companions of each: ``product_id, companion_id, pairs`` in both directions."""
    bought = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = bought.where(F.col("_orders") >= min_orders)
    # Each product stands once for every share of orders, so that the lines of a hot one spread over as many tasks.
    shares = frequent.select("product_id", _every_share())
    shared = items.withColumn("_share", _share_of("order_id"))
    pairs = item_pairs(shared.join(shares, ["product_id", "_share"], "left_semi")).where(F.col("pairs") >= min_orders)
    ways = F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("companion_id")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("companion_id")),
    )
    return frequent, pairs.select(F.inline(ways), "pairs")


def _every_share() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share")


def _share_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("int")


def product_association_rules(shop: Shop, min_orders: int = 10) -> DataFrame:
    """Which product to suggest to buyers of another.

    A basket is the set of known products on an order's realised lines. Two
    products that at least ``min_orders`` baskets share give one row per
    direction, with support, confidence and lift as exact quotients. Products
    in fewer baskets can't reach that and are left out before pairing.
    """
    items = _baskets(shop)
    frequent, companions = _bought_together(items, min_orders)
    known = frequent.join(shop.products.select("product_id", "product_name").dropDuplicates(["product_id"]), "product_id")
    baskets = F.broadcast(items.agg(F.count_distinct("order_id").alias("_baskets")))
    return (
        companions.join(known, "product_id")
        .join(known.toDF("companion_id", "_companion_orders", "companion_name"), "companion_id")
        .crossJoin(baskets)
        .select(
            "product_id",
            "companion_id",
            "product_name",
            "companion_name",
            F.col("pairs").alias("orders_together"),
            (F.col("pairs") / F.col("_baskets")).alias("support"),
            (F.col("pairs") / F.col("_orders")).alias("confidence"),
            # One product in the divisor makes lift the same in both directions. Doubles don't overflow.
            (F.col("pairs").cast("double") * F.col("_baskets") / (F.col("_orders").cast("double") * F.col("_companion_orders"))).alias("lift"),
        )
    )


PRODUCT_ASSOCIATION_RULES_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product_id FROM shop_order_lines
           WHERE {REALISED_SQL} AND product_id IN (SELECT product_id FROM shop_products)),
n AS (SELECT product_id, COUNT(*) AS orders FROM i GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS baskets FROM i),
c AS (SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 10)
SELECT c.product_id, c.companion_id, p.product_name, q.product_name AS companion_name,
       together AS orders_together, together / baskets AS support, together / n.orders AS confidence,
       together * baskets / (n.orders * m.orders) AS lift
FROM c JOIN n USING (product_id) JOIN n m ON m.product_id = c.companion_id
JOIN shop_products p ON p.product_id = c.product_id JOIN shop_products q ON q.product_id = c.companion_id, t
"""


def _part_of(offer: Column) -> Column:
    """The part of a customer's suggestions that has this one. Only where very many products are bought is there more than one."""
    return F.pmod(F.xxhash64(offer.companion_id), F.floor(F.col("_others") / MANY_BOUGHT) + 1)


def customer_recommendations(shop: Shop, n: int = 5, min_orders: int = 10) -> DataFrame:
    """The ``n`` products to suggest next to every customer, for cross-selling.

    A product's score is the greatest confidence that any product the customer
    has bought gives it (see :func:`product_association_rules`); ``because_of``
    is that product, the lowest id on ties. Products already bought are never
    suggested. Equal scores go by product id. Customers without a suggestion
    have no row.

    Of the companions of a bought product, only the best count: ``n``, and as
    many as the customer has bought other products. Any later one has at least
    ``n`` before it that the customer hasn't bought. Companions travel to the
    customer in short lists, one row for many, since they are most of what is
    shuffled.
    """
    frequent, companions = _bought_together(_baskets(shop), min_orders)
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("pairs"), "companion_id")) - 1
    placed = companions.join(frequent, "product_id").withColumn("_place", place).withColumn("_before", F.expr(f"_place - _place % {LISTED}"))
    listed = F.sort_array(F.collect_list(F.struct("_place", "companion_id", "pairs")))
    lists = placed.groupBy("product_id", "_orders", "_before").agg(listed.alias("_listed")).select("*", _every_share())
    bought = realised_lines(shop.orders).join(shop.customers, "customer_id", "left_semi").select("customer_id", "product_id").distinct()
    others = F.count(F.lit(1)).over(Window.partitionBy("customer_id")) - 1
    sized = bought.withColumn("_others", others).withColumn("_share", _share_of("customer_id"))
    # The bought product stands in its own list, without a number. Whatever has companions is a companion, so none is missed.
    counting = F.slice("_listed", F.lit(1), (F.col("_others") + n - F.col("_before")).cast("int"))
    itself = F.struct(F.lit(-1).alias("_place"), F.col("product_id").alias("companion_id"), F.lit(None).cast("bigint").alias("pairs"))
    offers = sized.join(lists, ["product_id", "_share"]).where(F.col("_before") < F.col("_others") + n).withColumn("_listed", F.array_append(counting, itself))
    parted = offers.withColumn("_part", F.explode(F.array_distinct(F.transform("_listed", _part_of))))
    parted = parted.withColumn("_listed", F.filter("_listed", lambda offer: _part_of(offer) == F.col("_part")))
    sent = parted.select(
        "customer_id", "_part", "product_id", "_orders", F.col("_listed.companion_id").alias("_companions"), F.col("_listed.pairs").alias("_pairs")
    ).repartition(shop.customers.count() // CUSTOMERS_A_PART + 1, "customer_id", "_part")
    score = F.col("pairs") / F.col("_orders")
    best = F.max(F.struct(score.isNull().alias("_bought"), score.alias("score"), (-F.col("product_id")).alias("_reason"))).alias("_best")
    scored = (
        sent.select("customer_id", "_part", "product_id", "_orders", F.inline(F.arrays_zip("_companions", "_pairs")).alias("companion_id", "pairs"))
        .groupBy("customer_id", "_part", F.col("companion_id").alias("product_id")).agg(best)
        .where(~F.col("_best._bought"))
        .select("customer_id", "product_id", (-F.col("_best._reason")).alias("because_of"), "_best.score")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    names = shop.products.select("product_id", "product_name")
    return (
        scored.withColumn("suggestion_rank", rank)
        .where(F.col("suggestion_rank") <= n)
        .join(names, "product_id")
        .select("customer_id", "suggestion_rank", "product_id", "product_name", "because_of", "score")
    )


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT order_id, customer_id, product_id FROM shop_order_lines WHERE {REALISED_SQL}),
i AS (SELECT DISTINCT order_id, product_id FROM r WHERE product_id IN (SELECT product_id FROM shop_products)),
n AS (SELECT product_id, COUNT(*) AS orders FROM i GROUP BY 1),
c AS (SELECT a.product_id, b.product_id AS companion, COUNT(*) AS together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 10),
b AS (SELECT DISTINCT customer_id, product_id FROM r WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
s AS (SELECT b.customer_id, c.companion AS product_id, b.product_id AS because_of, together / orders AS score
      FROM b JOIN c USING (product_id) JOIN n USING (product_id)
      WHERE NOT EXISTS (SELECT 1 FROM b h WHERE h.customer_id = b.customer_id AND h.product_id = c.companion)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY b.customer_id, c.companion ORDER BY together / orders DESC, b.product_id) = 1),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS suggestion_rank FROM s)
SELECT customer_id, suggestion_rank, product_id, p.product_name, because_of, score
FROM k JOIN shop_products p USING (product_id) WHERE suggestion_rank <= 5
"""
