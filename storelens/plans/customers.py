"""Customer reports: lifetime value, RFM segments, lapse and churn, cohorts.

Lines are priced and then summed per customer, so the one wholesale account
that places a large share of all lines is combined map-side before any shuffle.
Customer attributes are attached after aggregation, and the RFM quartiles are
told by their edges (:func:`quartile_scores`) instead of a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import pct, pct_sql, ratio, ratio_sql
from storelens.model import BAD_SQL, REALISED_SQL, Shop, is_realised, month_label, month_start, realised_lines
from storelens.operators.ranking import quartile_scores
from storelens.operators.rollups import money

# RFM segment labels by minimum total score (three quartile scores of 1-4).
RFM_SEGMENTS = ((10, "Champion"), (7, "Loyal"), (4, "At Risk"))
RFM_OTHERWISE = "Lost"


def _customer_sales(shop: Shop, *by: Column) -> DataFrame:
    """Per customer (and ``by``) with a realised, priced line: lines, amount, last date.

    Lines are priced first and then summed once, so all of a customer's lines
    are combined before the shuffle. The join on the product is on plain
    scans, so it can be split where one product has very many lines.
    """
    prices = shop.products.select("product_id", "price")
    return realised_lines(shop.orders).join(prices, "product_id").groupBy("customer_id", *by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("price") * F.col("quantity")).alias("amount"),
        F.max("order_date").alias("last_order_date"),
    )


def _data_end(orders: DataFrame) -> DataFrame:
    """One row: the last order date over all lines, any status."""
    return F.broadcast(orders.agg(F.max("order_date").alias("_data_end")))


def top_customers(shop: Shop, n: int | None = 10) -> DataFrame:
    """The ``n`` customers with the highest realised lifetime value (ties by
    id), with their realised line counts; ``n=None`` keeps all."""
    ranked = (
        _customer_sales(shop)
        .join(shop.customers.select("customer_id", "customer_name", "city"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "city",
            F.col("lines").alias("total_orders"),
            money("amount").alias("lifetime_value"),
        )
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id"))
    )
    return ranked.limit(n) if n is not None else ranked


TOP_CUSTOMERS_SQL = f"""
SELECT l.customer_id, c.customer_name, c.city, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(l.quantity * p.price) AS DECIMAL(38,2)) AS lifetime_value
FROM shop_order_lines l JOIN shop_products p USING (product_id)
JOIN shop_customers c ON c.customer_id = l.customer_id
WHERE {REALISED_SQL.replace('status', 'l.status')}
GROUP BY l.customer_id, c.customer_name, c.city
ORDER BY lifetime_value DESC NULLS LAST, l.customer_id LIMIT 10
"""


def repeat_vs_one_time(shop: Shop) -> DataFrame:
    """Customers with exactly one distinct order versus more, over lines of any
    status, with their share of all customers that have a line.

    A customer has exactly one distinct order when their smallest and largest
    order ids are equal, so a min/max aggregate, combined map-side, stands in
    for a distinct count.
    """
    per_customer = shop.orders.groupBy("customer_id").agg(
        F.min("order_id").alias("_first"), F.max("order_id").alias("_last")
    )
    kinds = per_customer.groupBy(
        F.when(F.col("_first") == F.col("_last"), F.lit("One-time customer"))
        .otherwise(F.lit("Repeat customer"))
        .alias("customer_type")
    ).agg(F.count(F.lit(1)).alias("num_customers"))
    # At most two rows: the window total runs over those only.
    total = F.sum("num_customers").over(Window.partitionBy())
    return kinds.select(
        "customer_type", "num_customers", pct(F.col("num_customers"), total).alias("pct_of_customers")
    ).orderBy("customer_type")


REPEAT_VS_ONE_TIME_SQL = f"""
WITH per AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM shop_order_lines GROUP BY 1),
k AS (SELECT CASE WHEN n = 1 THEN 'One-time customer' ELSE 'Repeat customer' END AS customer_type,
             COUNT(*) AS num_customers FROM per GROUP BY 1),
t AS (SELECT SUM(num_customers) AS total FROM k)
SELECT customer_type, CAST(num_customers AS BIGINT) AS num_customers,
       {pct_sql('num_customers', 'total')} AS pct_of_customers
FROM k, t ORDER BY customer_type
"""


def _segment(total: Column) -> Column:
    label = None
    for floor, name in RFM_SEGMENTS:
        label = (F.when if label is None else label.when)(total >= floor, F.lit(name))
    return label.otherwise(F.lit(RFM_OTHERWISE))


def _rfm_scored(shop: Shop) -> DataFrame:
    """RFM figures, total and segment per customer with a realised, priced
    line, plus that customer's last realised order date."""
    base = _customer_sales(shop).join(shop.customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id",
        "customer_name",
        F.col("lines").alias("frequency"),
        money("amount").alias("monetary"),
        "last_order_date",
    )
    scored = _with_segments(base)
    recency = F.datediff("_data_end", "last_order_date").alias("recency_days")
    return scored.crossJoin(_data_end(shop.orders)).select("*", recency).drop("_data_end")


def _with_segments(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``rfm_total`` and ``segment`` of customers, within each group of ``by``.

    The earliest last order is the greatest recency, whichever day that is
    counted from.
    """
    keys = {"_r": ("last_order_date", False, False), "_f": ("frequency", False, True), "_m": ("monetary", False, True)}
    scored = quartile_scores(sales, keys, tie_breaker="customer_id", by=by)
    total = F.col("_r") + F.col("_f") + F.col("_m")
    return scored.select("*", total.alias("rfm_total"), _segment(total).alias("segment")).drop(*keys)


def rfm_segments_all(shop: Shop) -> DataFrame:
    """Recency, frequency and monetary quartile scores (4 is best) and segment
    for every customer with a realised, priced line. Recency is measured to
    the last order date over all lines; ties in each ordering go by id."""
    return _rfm_scored(shop).select(
        "customer_id", "customer_name", "recency_days", "frequency", "monetary", "rfm_total", "segment"
    )


def rfm_segments(shop: Shop, n: int | None = 20) -> DataFrame:
    """The ``n`` customers with the highest RFM total (ties by id)."""
    ranked = rfm_segments_all(shop).orderBy(F.desc("rfm_total"), F.asc("customer_id"))
    return ranked.limit(n) if n is not None else ranked


RFM_SEGMENTS_ALL_SQL = f"""
WITH e AS (SELECT MAX(order_date) AS data_end FROM shop_order_lines),
b AS (SELECT l.customer_id, MAX(l.order_date) AS last, COUNT(*) AS frequency,
             SUM(l.quantity * p.price) AS monetary
      FROM shop_order_lines l JOIN shop_products p USING (product_id)
      WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1),
j AS (SELECT b.customer_id, c.customer_name,
             CAST(date_diff('day', b.last, e.data_end) AS INTEGER) AS recency_days,
             CAST(b.frequency AS BIGINT) AS frequency, CAST(b.monetary AS DECIMAL(38,2)) AS monetary
      FROM b JOIN shop_customers c ON c.customer_id = b.customer_id, e),
s AS (SELECT *, NTILE(4) OVER (ORDER BY recency_days DESC, customer_id) AS r,
                NTILE(4) OVER (ORDER BY frequency ASC, customer_id) AS f,
                NTILE(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS m FROM j)
SELECT customer_id, customer_name, recency_days, frequency, monetary,
       CAST(r + f + m AS INTEGER) AS rfm_total,
       CASE WHEN r + f + m >= 10 THEN 'Champion' WHEN r + f + m >= 7 THEN 'Loyal'
            WHEN r + f + m >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT * FROM ({RFM_SEGMENTS_ALL_SQL}) ORDER BY rfm_total DESC, customer_id LIMIT 20
"""


def rfm_segment_migration(shop: Shop) -> DataFrame:
    """How many customers move from each RFM segment to each other one between
    consecutive quarter ends, to see whether retention work pays off.

    A customer's segment at a quarter end is that of :func:`rfm_segments_all`
    over the lines up to that day. Quarters that aren't over by the last order
    date are left out. New buyers count from their second quarter end on.

    The lines are read once and summed per customer and quarter. Each
    customer's running totals are carried over quarters without an order, and
    the quartiles of all quarter ends are found together.
    """
    quarter = F.trunc("order_date", "quarter").alias("_quarter")
    # The quarter of the day after the last order is the first that isn't over.
    end = shop.orders.agg(F.add_months(F.trunc(F.date_add(F.max("order_date"), 1), "quarter"), -3).alias("_last"))
    own = Window.partitionBy("customer_id").orderBy("_quarter")
    sales = (
        _customer_sales(shop, quarter)
        .join(shop.customers.select("customer_id"), "customer_id", "left_semi")
        .crossJoin(F.broadcast(end))
        .where("_quarter <= _last")
        .select(
            "customer_id",
            F.sum("lines").over(own).alias("frequency"),
            money(F.sum("amount").over(own)).alias("monetary"),
            "last_order_date",
            "_quarter",
            F.coalesce(F.add_months(F.lead("_quarter").over(own), -3), "_last").alias("_until"),
        )
        .select("*", F.explode(F.expr("sequence(_quarter, _until, interval 3 months)")).alias("_start"))
        .select("customer_id", "frequency", "monetary", "last_order_date", F.last_day(F.add_months("_start", 2)).alias("quarter_end"))
    )
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("quarter_end"))
    moves = _with_segments(sales, by=["quarter_end"]).select("quarter_end", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return (
        moves.where("from_segment IS NOT NULL")
        .groupBy("quarter_end", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("quarter_end", "from_segment", "to_segment")
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH q AS (SELECT CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
           FROM (SELECT unnest(generate_series(date_trunc('quarter', MIN(order_date)), MAX(order_date), INTERVAL 3 MONTH)) AS d
                 FROM shop_order_lines)
           WHERE d + INTERVAL 3 MONTH - INTERVAL 1 DAY <= (SELECT MAX(order_date) FROM shop_order_lines)),
b AS (SELECT q.quarter_end, l.customer_id, MAX(l.order_date) AS last, COUNT(*) AS frequency, SUM(l.quantity * p.price) AS monetary
      FROM q JOIN shop_order_lines l ON l.order_date <= q.quarter_end JOIN shop_products p USING (product_id)
      JOIN shop_customers c ON c.customer_id = l.customer_id
      WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1, 2),
t AS (SELECT quarter_end, customer_id, NTILE(4) OVER (PARTITION BY quarter_end ORDER BY last, customer_id)
             + NTILE(4) OVER (PARTITION BY quarter_end ORDER BY frequency, customer_id)
             + NTILE(4) OVER (PARTITION BY quarter_end ORDER BY monetary NULLS FIRST, customer_id) AS total FROM b),
s AS (SELECT quarter_end, customer_id, CASE WHEN total >= 10 THEN 'Champion' WHEN total >= 7 THEN 'Loyal'
                                            WHEN total >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment FROM t)
SELECT v.quarter_end, u.segment AS from_segment, v.segment AS to_segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM s u JOIN s v ON u.customer_id = v.customer_id AND v.quarter_end = last_day(CAST(u.quarter_end + INTERVAL 3 MONTH AS DATE))
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def lapsed_customers_all(shop: Shop, inactive_days: int = 90) -> DataFrame:
    """Customers whose last line of any status is more than ``inactive_days``
    before the last order date of all lines."""
    last = shop.orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    # The global last date is the greatest of the per-customer last dates.
    data_end = F.broadcast(last.agg(F.max("last_order_date").alias("_data_end")))
    return (
        last.join(shop.customers.select("customer_id", "customer_name", "city"), "customer_id")
        .crossJoin(data_end)
        .select(
            "customer_id",
            "customer_name",
            "city",
            "last_order_date",
            F.datediff("_data_end", "last_order_date").alias("days_since_last_order"),
        )
        .where(F.col("days_since_last_order") > inactive_days)
    )


def lapsed_customers(shop: Shop, inactive_days: int = 90, n: int | None = 20) -> DataFrame:
    """The ``n`` customers absent longest among :func:`lapsed_customers_all`."""
    ranked = lapsed_customers_all(shop, inactive_days).orderBy(
        F.desc("days_since_last_order"), F.asc("customer_id")
    )
    return ranked.limit(n) if n is not None else ranked


LAPSED_CUSTOMERS_ALL_SQL = """
WITH per AS (SELECT customer_id, MAX(order_date) AS last FROM shop_order_lines GROUP BY 1),
e AS (SELECT MAX(order_date) AS data_end FROM shop_order_lines)
SELECT c.customer_id, c.customer_name, c.city, per.last AS last_order_date,
       CAST(date_diff('day', per.last, e.data_end) AS INTEGER) AS days_since_last_order
FROM per JOIN shop_customers c ON c.customer_id = per.customer_id, e
WHERE date_diff('day', per.last, e.data_end) > 90
"""

LAPSED_CUSTOMERS_SQL = f"""
SELECT * FROM ({LAPSED_CUSTOMERS_ALL_SQL}) ORDER BY days_since_last_order DESC, customer_id LIMIT 20
"""


def revenue_by_city(shop: Shop) -> DataFrame:
    """Per customer city as stored: distinct realised buyers, realised lines,
    revenue and revenue per buyer."""
    per_city = (
        _customer_sales(shop)
        .join(shop.customers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lines").alias("orders"),
            F.sum("amount").alias("revenue"),
        )
    )
    return per_city.select(
        "city",
        "customers",
        "orders",
        money("revenue").alias("realised_revenue"),
        ratio("revenue", "customers", 2).alias("revenue_per_customer"),
    ).orderBy(F.desc_nulls_last("realised_revenue"), F.asc_nulls_first("city"))


REVENUE_BY_CITY_SQL = f"""
WITH r AS (
  SELECT c.city, COUNT(DISTINCT l.customer_id) AS customers, COUNT(*) AS orders,
         SUM(l.quantity * p.price) AS revenue
  FROM shop_order_lines l JOIN shop_products p USING (product_id)
  JOIN shop_customers c ON c.customer_id = l.customer_id
  WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY c.city)
SELECT city, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(38,2)) AS realised_revenue,
       {ratio_sql('revenue', 'customers', 2, n_scale=2)} AS revenue_per_customer
FROM r ORDER BY realised_revenue DESC NULLS LAST, city NULLS FIRST
"""


def _signups(shop: Shop) -> DataFrame:
    return shop.customers.groupBy(month_start("join_date").alias("_month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    ).select(month_label("_month").alias("signup_month"), "new_customers")


def monthly_signups(shop: Shop) -> DataFrame:
    """New customers per signup month, buyers or not."""
    return _signups(shop).orderBy("signup_month")


MONTHLY_SIGNUPS_SQL = """
SELECT strftime(join_date, '%Y-%m') AS signup_month, CAST(COUNT(*) AS BIGINT) AS new_customers
FROM shop_customers GROUP BY 1 ORDER BY 1
"""


def acquisition_trend(shop: Shop) -> DataFrame:
    """New customers per signup month, the previous listed month's count and
    the growth percentage (months without signups are skipped)."""
    previous = F.lag("new_customers").over(Window.orderBy("signup_month"))
    return (
        _signups(shop)
        .select("signup_month", "new_customers", previous.alias("prev_month"))
        .select(
            "signup_month",
            "new_customers",
            "prev_month",
            pct(F.col("new_customers") - F.col("prev_month"), F.col("prev_month")).alias("growth_pct"),
        )
        .orderBy("signup_month")
    )


ACQUISITION_TREND_SQL = f"""
WITH s AS (SELECT strftime(join_date, '%Y-%m') AS signup_month, COUNT(*) AS n
           FROM shop_customers GROUP BY 1),
g AS (SELECT signup_month, n, LAG(n) OVER (ORDER BY signup_month) AS prev FROM s)
SELECT signup_month, CAST(n AS BIGINT) AS new_customers, CAST(prev AS BIGINT) AS prev_month,
       {pct_sql('n - prev', 'prev')} AS growth_pct
FROM g ORDER BY signup_month
"""


def clv_by_cohort(shop: Shop) -> DataFrame:
    """Realised revenue and revenue per active buyer by first-purchase cohort
    month and whole months elapsed since each customer's first realised order.

    The order month is a grouping key but not an output, so a
    ``(cohort_month, month_index)`` pair can appear twice.
    """
    # Lines are priced first and summed per customer and day, so that the
    # largest customer has one row per day when customers are put together.
    # The first order counts even if its product is unknown.
    prices = shop.products.select("product_id", "price", F.lit(1).alias("_known"))
    days = (
        realised_lines(shop.orders)
        .join(prices, "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("amount"), F.count("_known").alias("_known"))
    )
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    dated = days.withColumn("_first", first).where("_known > 0").select(
        "customer_id",
        "amount",
        month_start("_first").alias("_cohort"),
        month_start("order_date").alias("_order_month"),
        F.timestamp_diff("MONTH", F.col("_first"), F.col("order_date"))
        .cast("bigint")
        .alias("month_index"),
    )
    keys = ["_cohort", "_order_month", "month_index"]
    per_buyer = dated.groupBy(*keys, "customer_id").agg(F.sum("amount").alias("amount"))
    groups = per_buyer.groupBy(*keys).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("buyers")
    )
    return groups.select(
        month_label("_cohort").alias("cohort_month"),
        "month_index",
        money("revenue").alias("revenue"),
        ratio("revenue", "buyers", 2).alias("revenue_per_customer"),
    ).orderBy("cohort_month", "month_index")


CLV_BY_COHORT_SQL = f"""
WITH r AS (SELECT * FROM shop_order_lines WHERE {REALISED_SQL}),
f AS (SELECT customer_id, MIN(order_date) AS first FROM r GROUP BY 1),
j AS (SELECT strftime(f.first, '%Y-%m') AS cohort_month, strftime(r.order_date, '%Y-%m') AS om,
             12 * (year(r.order_date) - year(f.first)) + month(r.order_date) - month(f.first)
               - CASE WHEN day(r.order_date) < day(f.first) THEN 1 ELSE 0 END AS month_index,
             r.customer_id, r.quantity * p.price AS amount
      FROM r JOIN f USING (customer_id) JOIN shop_products p ON p.product_id = r.product_id),
g AS (SELECT cohort_month, om, month_index, SUM(amount) AS revenue,
             COUNT(DISTINCT customer_id) AS buyers FROM j GROUP BY 1, 2, 3)
SELECT cohort_month, CAST(month_index AS BIGINT) AS month_index,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {ratio_sql('revenue', 'buyers', 2, n_scale=2)} AS revenue_per_customer
FROM g ORDER BY cohort_month, month_index
"""



def monthly_cohort_retention(shop: Shop) -> DataFrame:
    """Share of each first-purchase cohort that buys again in each later month.

    A customer's cohort is the calendar month of their first realised line.
    ``month_index`` counts calendar months from the cohort month to a month in
    which the customer has a realised line; index 0 is the cohort month itself,
    so its retention is 100%. ``retention_pct`` is the share of the cohort's
    customers active in that month. Months in which no one in a cohort buys
    are absent.

    Each customer's active months are gathered as a set. Its size is bounded
    by the calendar, not by the customer's line count, and it is combined
    map-side, so a customer holding a large share of all lines reaches the
    shuffle as one short row.
    """
    months = (
        realised_lines(shop.orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("_months"))
    )
    spans = months.select(
        F.array_min("_months").alias("_cohort"), F.explode("_months").alias("_month")
    )
    counts = spans.groupBy("_cohort", "_month").agg(F.count(F.lit(1)).alias("active_customers"))
    # One row per cohort and month: small enough for a window per cohort.
    size = F.max(F.when(F.col("_month") == F.col("_cohort"), F.col("active_customers"))).over(
        Window.partitionBy("_cohort")
    )
    return (
        counts.withColumn("cohort_customers", size)
        .select(
            month_label("_cohort").alias("cohort_month"),
            F.months_between("_month", "_cohort").cast("int").alias("month_index"),
            "cohort_customers",
            "active_customers",
            pct("active_customers", "cohort_customers").alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_index")
    )


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
           FROM shop_order_lines WHERE {REALISED_SQL} AND customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY 1),
g AS (SELECT c.cohort, m.month, COUNT(*) AS active FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT *, MAX(CASE WHEN month = cohort THEN active END) OVER (PARTITION BY cohort) AS size FROM g)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS INTEGER) AS month_index,
       size AS cohort_customers, active AS active_customers,
       {pct_sql('active', 'size')} AS retention_pct
FROM s ORDER BY cohort_month, month_index
"""

def churned_customers(
    shop: Shop, as_of: dt.date | str | None = None, inactive_days: int = 90
) -> DataFrame:
    """Customers whose last realised, priced line is more than
    ``inactive_days`` before ``as_of`` (default: today), with realised spend."""
    anchor = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return (
        _customer_sales(shop)
        .join(shop.customers.select("customer_id", "customer_name", "city"), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "city",
            "last_order_date",
            F.datediff(anchor, F.col("last_order_date")).alias("days_inactive"),
            money("amount").alias("historical_total_spend"),
        )
        .where(F.col("days_inactive") > inactive_days)
    )


def churned_customers_sql(as_of: str) -> str:
    """Reference SQL of :func:`churned_customers` for a fixed ``as_of`` day."""
    return f"""
WITH b AS (SELECT l.customer_id, MAX(l.order_date) AS last, SUM(l.quantity * p.price) AS spend
           FROM shop_order_lines l JOIN shop_products p USING (product_id)
           WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1)
SELECT b.customer_id, c.customer_name, c.city, b.last AS last_order_date,
       CAST(date_diff('day', b.last, DATE '{as_of}') AS INTEGER) AS days_inactive,
       CAST(b.spend AS DECIMAL(38,2)) AS historical_total_spend
FROM b JOIN shop_customers c ON c.customer_id = b.customer_id
WHERE date_diff('day', b.last, DATE '{as_of}') > 90
"""


def avg_time_to_second_purchase(shop: Shop) -> DataFrame:
    """Mean days from each customer's first to second distinct realised order,
    rounded half away from zero; one row, NULL when nobody qualifies.

    Orders are reduced to one row per customer and day first, so the window
    per customer spans at most the number of days in the data, whatever the
    customer's volume.
    """
    # A day holds two or more distinct orders exactly when its largest order
    # id exceeds its smallest.
    orders = realised_lines(shop.orders).groupBy("customer_id", "order_date").agg(
        (F.max("order_id") > F.min("order_id")).alias("_several")
    )
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    first = orders.select(
        "order_date",
        "_several",
        F.row_number().over(by_day).alias("_rank"),
        F.lead("order_date").over(by_day).alias("_next"),
    ).where(F.col("_rank") == 1)
    gap = F.when(F.col("_several"), F.lit(0)).otherwise(F.datediff("_next", "order_date"))
    gaps = first.select(gap.alias("gap"))
    return gaps.agg(
        ratio(F.sum("gap"), F.count("gap"), 0).cast("bigint").alias("avg_days_to_second_purchase")
    )


AVG_TIME_TO_SECOND_PURCHASE_SQL = f"""
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM shop_order_lines
           WHERE {REALISED_SQL}),
n AS (SELECT customer_id, order_date,
             ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM o),
g AS (SELECT a.customer_id, date_diff('day', a.order_date, b.order_date) AS gap
      FROM n a JOIN n b ON a.customer_id = b.customer_id AND a.rn = 1 AND b.rn = 2)
SELECT CAST({ratio_sql('SUM(gap)', 'COUNT(gap)', 0)} AS BIGINT) AS avg_days_to_second_purchase FROM g
"""


# Binary logarithm of a sketch's buckets; the relative standard error is 1.04 / sqrt(buckets), about 1.1 %.
SKETCH_BUCKETS = 13


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """``order_date, buyers``: a HyperLogLog sketch of each day's realised
    buyers, unknown customers included.

    Sketches can be stored and merged. When lines arrive, append the sketches
    of those lines alone, whatever days they belong to: a buyer that is already
    in a day's other sketches isn't counted again.
    """
    return realised_lines(orders).groupBy("order_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BUCKETS).alias("buyers"))


def monthly_buyers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct realised buyers per order month from
    :func:`daily_buyer_sketches`, of which a day may have several."""
    per_month = sketches.groupBy(month_start("order_date").alias("_month")).agg(F.hll_union_agg("buyers").alias("_buyers"))
    return per_month.select(
        month_label("_month").alias("order_month"),
        F.hll_sketch_estimate("_buyers").cast("double").alias("active_customers_estimate"),
    ).orderBy("order_month")


def approx_monthly_active_customers(shop: Shop) -> DataFrame:
    """Estimated distinct realised buyers per order month, with a relative
    standard error of about 1.1 %; unknown customers count."""
    return monthly_buyers(daily_buyer_sketches(shop.orders))


def customer_profile(shop: Shop) -> DataFrame:
    """One row per customer, buyers or not: lines of any status, realised
    priced lines and revenue, last realised order and RFM total and segment.

    A customer has realised, priced lines exactly when they have an RFM row,
    whose frequency, monetary value and last order date are those figures, so
    the realised lines are aggregated once, for the RFM scores.
    """
    all_lines = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_all"))
    rfm = _rfm_scored(shop).select(
        "customer_id", "frequency", "monetary", "last_order_date", "rfm_total", "segment"
    )
    joined = (
        shop.customers.select("customer_id", "customer_name", "city")
        .join(all_lines, "customer_id", "left")
        .join(rfm, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "customer_name",
        "city",
        F.coalesce(F.col("_all"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("realised_orders"),
        F.col("monetary").alias("realised_revenue"),
        F.col("last_order_date").alias("last_realised_order_date"),
        "rfm_total",
        "segment",
    )


CUSTOMER_PROFILE_SQL = f"""
WITH a AS (SELECT customer_id, COUNT(*) AS n FROM shop_order_lines GROUP BY 1),
s AS (SELECT l.customer_id, COUNT(*) AS n, SUM(l.quantity * p.price) AS revenue,
             MAX(l.order_date) AS last
      FROM shop_order_lines l JOIN shop_products p USING (product_id)
      WHERE {REALISED_SQL.replace('status', 'l.status')} GROUP BY 1),
r AS ({RFM_SEGMENTS_ALL_SQL})
SELECT c.customer_id, c.customer_name, c.city, CAST(COALESCE(a.n, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS realised_orders,
       CAST(s.revenue AS DECIMAL(38,2)) AS realised_revenue, s.last AS last_realised_order_date,
       r.rfm_total, r.segment
FROM shop_customers c LEFT JOIN a ON a.customer_id = c.customer_id
LEFT JOIN s ON s.customer_id = c.customer_id LEFT JOIN r ON r.customer_id = c.customer_id
"""
