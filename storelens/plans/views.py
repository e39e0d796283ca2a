"""The thirteen view reports as SQL over named tables, for views that stay current.

A permanent view is resolved again at every read, so it follows appends to its
tables and their replacement. It can hold SQL only; each text here returns what
the report function of the same name returns.
"""

from __future__ import annotations

from storelens.functions.numeric import pct_text, ratio_text
from storelens.model import BAD_SQL, REALISED_SQL
from storelens.operators.ranking import band_text
from storelens.plans.products import ABC_A, ABC_B, ABC_C, STOCK_CRITICAL, STOCK_OK, STOCK_WARNING


def view_queries(categories: str, customers: str, products: str, orders: str, as_of: str | None = None) -> dict[str, str]:
    """The query of each report, by name. Tables are given as they stand in a
    FROM clause; churn is counted to ``as_of``, or else to the day of reading."""
    day = f"DATE '{as_of}'" if as_of else "current_date()"
    priced = f"SELECT l.*, p.price, p.product_name, p.category_id, p.stock, l.quantity * p.price AS amount FROM {orders} l JOIN {products} p ON l.product_id = p.product_id"
    sold = f"{priced} WHERE {REALISED_SQL}"
    per_product = f"SELECT product_id, product_name, category_id, stock, sum(quantity) AS units, sum(amount) AS revenue, min(order_date) AS first, max(order_date) AS last FROM ({sold}) GROUP BY ALL"
    share = "running * {1} <= total * {0} AND total > 0 OR running * {1} >= total * {0} AND total < 0"
    return {
        "executive_dashboard": f"""
            WITH l AS (SELECT count(*) AS n, count_if({REALISED_SQL}) AS done, count(DISTINCT if({REALISED_SQL}, customer_id, NULL)) AS active,
                              count(DISTINCT if({REALISED_SQL}, product_id, NULL)) AS sold FROM {orders}),
            r AS (SELECT sum(amount) AS revenue FROM ({sold})), c AS (SELECT count(*) AS customers FROM {customers}),
            s AS (SELECT count_if(stock < 10) AS low FROM {products})
            SELECT customers AS total_customers, active AS active_customers, done AS completed_orders, {pct_text('done', 'n', 1)} AS completion_rate_pct,
                   cast(revenue AS decimal(38,2)) AS realised_revenue, {ratio_text('revenue', 'done', 2)} AS avg_order_value,
                   sold AS products_sold, low AS critical_low_stock_products
            FROM c CROSS JOIN l CROSS JOIN r CROSS JOIN s""",
        "clv_by_cohort": f"""
            WITH d AS (SELECT l.customer_id, l.order_date, sum(l.quantity * p.price) AS amount, count(p.product_id) AS known
                       FROM {orders} l LEFT JOIN {products} p ON l.product_id = p.product_id WHERE {REALISED_SQL} GROUP BY ALL),
            f AS (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first FROM d),
            b AS (SELECT trunc(first, 'MM') AS cohort, trunc(order_date, 'MM') AS month, timestampdiff(MONTH, first, order_date) AS month_index,
                         customer_id, sum(amount) AS amount FROM f WHERE known > 0 GROUP BY ALL),
            g AS (SELECT cohort, month, month_index, sum(amount) AS revenue, count(*) AS buyers FROM b GROUP BY ALL)
            SELECT date_format(cohort, 'yyyy-MM') AS cohort_month, cast(month_index AS bigint) AS month_index, cast(revenue AS decimal(38,2)) AS revenue,
                   {ratio_text('revenue', 'buyers', 2)} AS revenue_per_customer
            FROM g ORDER BY cohort_month, month_index""",
        "repeat_rate_by_category": f"""
            WITH b AS (SELECT customer_id, category_id, max(order_id) > min(order_id) AS repeated FROM ({sold}) GROUP BY ALL),
            g AS (SELECT c.category_name, count(DISTINCT b.customer_id) AS buyers, count_if(repeated) AS again
                  FROM b JOIN {categories} c ON c.category_id = b.category_id GROUP BY ALL)
            SELECT category_name, buyers AS total_buyers, again AS repeat_buyers, {pct_text('again', 'buyers')} AS repeat_rate_pct FROM g ORDER BY category_name""",
        "churned_customers": f"""
            WITH b AS (SELECT customer_id, max(order_date) AS last, sum(amount) AS spend FROM ({sold}) GROUP BY ALL)
            SELECT c.customer_id, c.customer_name, c.city, last AS last_order_date, datediff({day}, last) AS days_inactive,
                   cast(spend AS decimal(38,2)) AS historical_total_spend
            FROM b JOIN {customers} c ON c.customer_id = b.customer_id WHERE datediff({day}, last) > 90""",
        "product_abc_classification": f"""
            WITH s AS (SELECT r.*, c.category_name, {band_text('revenue')} AS band FROM ({per_product}) r JOIN {categories} c ON c.category_id = r.category_id),
            t AS (SELECT band, sum(revenue) AS own FROM s GROUP BY band),
            b AS (SELECT band, sum(own) OVER (ORDER BY band NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before, sum(own) OVER () AS total FROM t),
            w AS (SELECT *, sum(revenue) OVER (PARTITION BY band ORDER BY revenue DESC NULLS LAST, product_id ROWS UNBOUNDED PRECEDING) AS within FROM s),
            k AS (SELECT w.*, total, coalesce(before + within, before, within) AS running FROM w JOIN b ON w.band <=> b.band)
            SELECT product_id, product_name, category_name, cast(revenue AS decimal(38,2)) AS revenue, units AS units_sold,
                   {pct_text('running', 'total')} AS cumulative_pct,
                   CASE WHEN {share.format(4, 5)} THEN '{ABC_A}' WHEN {share.format(19, 20)} THEN '{ABC_B}' ELSE '{ABC_C}' END AS abc_class
            FROM k""",
        "high_risk_products": f"""
            WITH a AS (SELECT product_id, count(*) AS n, count_if({BAD_SQL}) AS bad FROM {orders} GROUP BY ALL HAVING count(*) >= 10)
            SELECT p.product_id, p.product_name, n AS total_orders, bad AS bad_orders, {pct_text('bad', 'n')} AS bad_rate_pct, cast(p.price AS decimal(38,2)) AS avg_price
            FROM a JOIN {products} p ON p.product_id = a.product_id ORDER BY bad_rate_pct DESC, p.product_id""",
        "inventory_risk": f"""
            WITH d AS (SELECT *, datediff(last, first) + 1 AS days FROM ({per_product})),
            k AS (SELECT *, {ratio_text('units * 14', 'days', 0)} AS reorder, {ratio_text('units * 7', 'days', 0)} AS critical FROM d WHERE days > 30)
            SELECT product_id, product_name, stock AS current_stock, {ratio_text('units', 'days', 2)} AS avg_daily_demand, reorder AS suggested_reorder_point,
                   CASE WHEN stock < critical THEN '{STOCK_CRITICAL}' WHEN stock < reorder THEN '{STOCK_WARNING}' ELSE '{STOCK_OK}' END AS stock_status
            FROM k""",
        "basket_affinity": f"""
            WITH i AS (SELECT order_id, product_id, product_name, count(*) AS n FROM ({sold}) GROUP BY ALL)
            SELECT a.product_name AS name_a, b.product_name AS name_b, sum(a.n * b.n) AS co_occurrence_count
            FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
            GROUP BY ALL ORDER BY co_occurrence_count DESC, name_a, name_b""",
        "seasonal_revenue": f"""
            WITH m AS (SELECT month(order_date) AS month_number, count(*) AS orders, sum(amount) AS revenue, count(amount) AS priced FROM ({sold}) GROUP BY ALL)
            SELECT date_format(make_date(2000, month_number, 1), 'MMMM') AS month_name, month_number, orders, cast(revenue AS decimal(38,2)) AS revenue,
                   {ratio_text('revenue', 'priced', 2)} AS aov
            FROM m ORDER BY month_number""",
        "acquisition_trend": f"""
            WITH s AS (SELECT date_format(join_date, 'yyyy-MM') AS signup_month, count(*) AS n FROM {customers} GROUP BY ALL),
            g AS (SELECT *, lag(n) OVER (ORDER BY signup_month) AS prev FROM s)
            SELECT signup_month, n AS new_customers, prev AS prev_month, {pct_text('(n - prev)', 'prev')} AS growth_pct FROM g ORDER BY signup_month""",
        "financial_impact_bad_orders": f"""
            WITH t AS (SELECT sum(amount) FILTER (WHERE {REALISED_SQL}) AS realised, sum(amount) FILTER (WHERE {BAD_SQL}) AS lost, sum(amount) AS total FROM ({priced}))
            SELECT inline(array(struct('Total Realised Revenue' AS metric, cast(realised AS decimal(38,2)) AS value),
                                struct('Revenue Lost to Returns/Cancellations' AS metric, cast(lost AS decimal(38,2)) AS value),
                                struct('Percentage Lost' AS metric, {pct_text('coalesce(lost, 0)', 'total')} AS value))) FROM t""",
        "avg_time_to_second_purchase": f"""
            WITH d AS (SELECT customer_id, order_date, max(order_id) > min(order_id) AS several FROM {orders} WHERE {REALISED_SQL} GROUP BY ALL),
            n AS (SELECT *, row_number() OVER own AS place, lead(order_date) OVER own AS next FROM d WINDOW own AS (PARTITION BY customer_id ORDER BY order_date)),
            g AS (SELECT sum(if(several, 0, datediff(next, order_date))) AS days, count(if(several, 0, datediff(next, order_date))) AS buyers FROM n WHERE place = 1)
            SELECT cast({ratio_text('days', 'buyers', 0)} AS bigint) AS avg_days_to_second_purchase FROM g""",
        "return_cancel_trend": f"""
            WITH m AS (SELECT date_format(order_date, 'yyyy-MM') AS month, count(*) AS n, count_if({BAD_SQL}) AS bad FROM {orders} GROUP BY ALL)
            SELECT month, n AS total_orders, bad AS bad_orders, {pct_text('bad', 'n')} AS bad_rate_pct FROM m ORDER BY month""",
    }
