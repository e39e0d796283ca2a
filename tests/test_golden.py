"""A nine-line shop whose results were worked out by hand. The rows sit on
the reports' thresholds (90 idle days, stock 10 and 50, 30 active days, an
exact tie in revenue, month ends), so they catch misreadings that an
independent SQL version could share."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens.model import Shop
from storelens.plans import customers as C
from storelens.plans import operations as O
from storelens.plans import products as P
from storelens.plans import revenue as R

CATEGORIES = [(1, "Tools", "Hand tools"), (2, "Garden", None), (3, "Empty", "No products")]
CUSTOMERS = [
    (1, "Ada", "c1@example.com", "Oslo", "2022-11-05"),
    (2, "Bo", "c2@example.com", "Oslo", "2022-11-20"),
    (3, "Cy", "c3@example.com", "Lima", "2023-01-10"),
    (4, "Di", "c4@example.com", "Lima", "2023-01-11"),
    (5, "Ed", "c5@example.com", "Pune", "2023-01-12"),
]
PRODUCTS = [
    (1, "Hammer", 1, "10.00", 0),
    (2, "Saw", 1, "20.00", 3),
    (3, "Hose", 2, "5.00", 49),
    (4, "Rake", 2, "25.00", 50),
    (5, "Drill", 1, "100.00", 9),
    (6, "Spade", 2, "15.00", 10),
]
ORDERS = [
    (1, 1, 1, 25, "2023-01-31", "Delivered"),
    (2, 1, 2, 5, "2023-02-28", "Shipped"),
    (3, 2, 3, 19, "2023-01-15", "Delivered"),
    (4, 2, 3, 11, "2023-02-14", "Processing"),
    (5, 1, 1, 15, "2023-04-30", "Delivered"),
    (6, 3, 2, 15, "2023-04-28", "Delivered"),
    (7, 3, 4, 2, "2023-04-28", "Shipped"),
    (8, 4, 5, 1, "2023-04-29", "Cancelled"),
    (9, 2, 5, 6, "2023-07-29", "Returned"),
]


def make_shop(spark, orders=ORDERS):
    return Shop(
        categories=spark.createDataFrame(CATEGORIES, "category_id bigint, category_name string, description string"),
        customers=spark.createDataFrame(
            CUSTOMERS, "customer_id bigint, customer_name string, email string, city string, join_date string"
        ).withColumn("join_date", F.to_date("join_date")),
        products=spark.createDataFrame(
            [(a, b, c, D(p), s) for a, b, c, p, s in PRODUCTS],
            "product_id bigint, product_name string, category_id bigint, price decimal(10,2), stock int",
        ),
        orders=spark.createDataFrame(
            [(a, b, c, q, dt.date.fromisoformat(d), s) for a, b, c, q, d, s in orders],
            "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date date, status string",
        ),
    )


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_dashboard_and_overview(shop):
    assert tuple(O.executive_dashboard(shop).first()) == (5, 3, 7, D("77.8"), D("1000.00"), D("142.86"), 4, 3)
    assert tuple(R.revenue_overview(shop).first()) == (9, D("1700.00"), D("1000.00"), D("22.22"))
    assert tuple(O.table_counts(shop).first()) == (5, 6, 3, 9)
    impact = dict(rows(R.financial_impact_bad_orders(shop), "metric", "value"))
    assert impact == {
        "Total Realised Revenue": D("1000.00"),
        "Revenue Lost to Returns/Cancellations": D("700.00"),
        "Percentage Lost": D("41.18"),
    }


def test_monthly_reports(shop):
    assert rows(R.monthly_revenue(shop), "order_month", "orders_placed", "realised_revenue") == [
        ("2023-01", 2, D("345.00")), ("2023-02", 2, D("155.00")), ("2023-04", 3, D("500.00"))]
    assert rows(R.monthly_revenue_growth(shop), "prev_month_revenue", "mom_growth_pct") == [
        (None, None), (D("345.00"), D("-55.07")), (D("155.00"), D("222.58"))]
    assert [r.cumulative_revenue for r in R.cumulative_revenue(shop).collect()] == [
        D("345.00"), D("500.00"), D("1000.00")]
    assert [r.avg_order_value for r in R.monthly_avg_order_value(shop).collect()] == [
        D("172.50"), D("77.50"), D("166.67")]
    assert rows(R.seasonal_revenue(shop), "month_name", "month_number", "orders", "aov") == [
        ("January", 1, 2, D("172.50")), ("February", 2, 2, D("77.50")), ("April", 4, 3, D("166.67"))]
    assert rows(O.return_cancel_trend(shop), "month", "total_orders", "bad_orders", "bad_rate_pct") == [
        ("2023-01", 2, 0, D("0.00")), ("2023-02", 2, 0, D("0.00")),
        ("2023-04", 4, 1, D("25.00")), ("2023-07", 1, 1, D("100.00"))]
    assert rows(R.yearly_revenue(shop), "order_year", "realised_revenue", "total_orders") == [(2023, D("1000.00"), 7)]
    assert rows(O.order_size_distribution(shop), "order_size_bucket", "num_orders") == [
        ("1-5 units", 3), ("6-10 units", 1), ("11-15 units", 3), ("16-19 units", 2)]


def test_customer_reports(shop):
    got = sorted(rows(C.clv_by_cohort(shop), "cohort_month", "month_index", "revenue", "revenue_per_customer"))
    assert got == sorted([
        ("2023-01", 0, D("345.00"), D("172.50")), ("2023-01", 0, D("155.00"), D("77.50")),
        ("2023-01", 2, D("150.00"), D("150.00")), ("2023-04", 0, D("350.00"), D("350.00"))])
    churned = C.churned_customers(shop, as_of="2023-07-29")
    assert sorted(rows(churned, "customer_id", "last_order_date", "days_inactive", "historical_total_spend")) == [
        (2, dt.date(2023, 2, 14), 165, D("150.00")), (3, dt.date(2023, 4, 28), 92, D("350.00"))]
    assert rows(C.acquisition_trend(shop), "signup_month", "new_customers", "prev_month", "growth_pct") == [
        ("2022-11", 2, None, None), ("2023-01", 3, 2, D("50.00"))]
    assert C.avg_time_to_second_purchase(shop).first()[0] == 19
    assert rows(C.top_customers(shop), "customer_id", "total_orders", "lifetime_value") == [
        (1, 3, D("500.00")), (3, 2, D("350.00")), (2, 2, D("150.00"))]
    assert rows(C.repeat_vs_one_time(shop), "customer_type", "num_customers", "pct_of_customers") == [
        ("One-time customer", 1, D("25.00")), ("Repeat customer", 3, D("75.00"))]
    assert rows(C.rfm_segments(shop), "customer_id", "recency_days", "frequency", "monetary", "rfm_total", "segment") == [
        (1, 90, 3, D("500.00"), 9, "Loyal"), (3, 92, 2, D("350.00"), 6, "At Risk"), (2, 165, 2, D("150.00"), 3, "Lost")]
    assert rows(C.lapsed_customers(shop), "customer_id", "last_order_date", "days_since_last_order") == [
        (3, dt.date(2023, 4, 28), 92), (4, dt.date(2023, 4, 29), 91)]
    assert rows(C.revenue_by_city(shop), "city", "customers", "orders", "realised_revenue", "revenue_per_customer") == [
        ("Oslo", 2, 5, D("650.00"), D("325.00")), ("Lima", 1, 2, D("350.00"), D("350.00"))]
    assert rows(C.monthly_signups(shop), "signup_month", "new_customers") == [("2022-11", 2), ("2023-01", 3)]


def test_product_reports(shop):
    abc = rows(P.product_abc_classification(shop), "product_id", "revenue", "units_sold", "cumulative_pct", "abc_class")
    assert sorted((a, b, c, d, e[0]) for a, b, c, d, e in abc) == [
        (1, D("400.00"), 40, D("40.00"), "A"), (2, D("400.00"), 20, D("80.00"), "A"),
        (3, D("150.00"), 30, D("95.00"), "B"), (4, D("50.00"), 2, D("100.00"), "C")]
    assert sorted(rows(P.inventory_risk(shop), "product_id", "current_stock", "avg_daily_demand",
                       "suggested_reorder_point", "stock_status")) == [
        (1, 0, D("0.44"), D("6"), P.STOCK_CRITICAL), (2, 3, D("0.33"), D("5"), P.STOCK_WARNING),
        (3, 49, D("0.97"), D("14"), "OK")]
    assert sorted(rows(P.repeat_rate_by_category(shop), "category_name", "total_buyers", "repeat_buyers",
                       "repeat_rate_pct")) == [("Garden", 2, 1, D("50.00")), ("Tools", 2, 1, D("50.00"))]
    assert P.basket_affinity(shop).count() == 0
    assert rows(P.top_products(shop), "product_id", "units_sold", "realised_revenue") == [
        (1, 40, D("400.00")), (2, 20, D("400.00")), (3, 30, D("150.00")), (4, 2, D("50.00"))]
    assert rows(P.category_performance(shop), "category_name", "products_in_category", "units_sold",
                "realised_revenue") == [("Tools", 2, 60, D("800.00")), ("Garden", 2, 32, D("200.00"))]
    assert rows(P.top_products_per_category(shop), "category_name", "product_id", "revenue", "rank_in_category") == [
        ("Garden", 3, D("150.00"), 1), ("Garden", 4, D("50.00"), 2),
        ("Tools", 1, D("400.00"), 1), ("Tools", 2, D("400.00"), 1)]
    assert rows(P.never_ordered_products(shop), "product_id", "price", "stock") == [(6, D("15.00"), 10)]
    assert rows(P.low_stock_demand(shop), "product_id", "current_stock", "units_sold_all_time",
                "demand_to_stock_ratio") == [(2, 3, 20, D("6.67")), (3, 49, 30, D("0.61")), (1, 0, 40, None)]
    assert O.high_risk_products(shop).count() == 0
    assert rows(O.high_risk_products(shop, min_orders=2), "product_id", "total_orders", "bad_orders",
                "bad_rate_pct", "avg_price") == [
        (5, 2, 2, D("100.00"), D("100.00")), (1, 2, 0, D("0.00"), D("10.00")),
        (2, 2, 0, D("0.00"), D("20.00")), (3, 2, 0, D("0.00"), D("5.00"))]
    assert O.product_cancel_rates(shop).count() == 0
    assert rows(O.product_cancel_rates(shop, min_orders=2), "product_id", "pct_cancelled_or_returned") == [
        (5, D("100.00")), (1, D("0.00")), (2, D("0.00")), (3, D("0.00"))]


def test_status_mix(shop):
    assert sorted(rows(O.order_status_mix(shop), "status", "order_count", "pct_of_orders")) == [
        ("Cancelled", 1, D("11.11")), ("Delivered", 4, D("44.44")), ("Processing", 1, D("11.11")),
        ("Returned", 1, D("11.11")), ("Shipped", 2, D("22.22"))]


def test_variants(spark):
    basket = [o if o[0] != 7 else (6,) + o[1:] for o in ORDERS]
    shop = make_shop(spark, basket)
    assert rows(P.basket_affinity(shop), "name_a", "name_b", "co_occurrence_count") == [("Saw", "Rake", 1)]
    assert C.avg_time_to_second_purchase(shop).first()[0] == 29
    assert rows(C.repeat_vs_one_time(shop), "customer_type", "num_customers") == [
        ("One-time customer", 2), ("Repeat customer", 2)]
    orphan = make_shop(spark, ORDERS + [(10, 1, 99, 1, "2023-05-01", "Delivered")])
    dash = O.executive_dashboard(orphan).first()
    assert (dash.completed_orders, dash.avg_order_value) == (8, D("125.00"))
    assert tuple(R.revenue_overview(orphan).first()) == (9, D("1700.00"), D("1000.00"), D("22.22"))
    clean = make_shop(spark, ORDERS[:7])
    impact = dict(rows(R.financial_impact_bad_orders(clean), "metric", "value"))
    assert impact["Revenue Lost to Returns/Cancellations"] is None and impact["Percentage Lost"] == D("0.00")


def test_cohort_retention(shop):
    # Customer 4 only cancels, so has no cohort; customer 1 skips March.
    got = rows(
        C.monthly_cohort_retention(shop),
        "cohort_month", "month_index", "cohort_customers", "active_customers", "retention_pct",
    )
    assert got == [
        ("2023-01", 0, 2, 2, D("100.00")),
        ("2023-01", 1, 2, 2, D("100.00")),
        ("2023-01", 3, 2, 1, D("50.00")),
        ("2023-04", 0, 1, 1, D("100.00")),
    ]


def test_category_abc(shop):
    got = sorted(
        rows(
            P.category_abc_classification(shop),
            "category_name", "revenue", "units_sold", "products_sold", "cumulative_pct", "abc_class",
        ),
        key=lambda r: r[4],
    )
    # Tools reaches exactly 80% of revenue, the inclusive bound of class A.
    assert got == [
        ("Tools", D("800.00"), 60, 2, D("80.00"), P.ABC_A),
        ("Garden", D("200.00"), 32, 2, D("100.00"), P.ABC_C),
    ]


def test_order_value_bands(spark):
    # A refund line (negative quantity) and a line of an unknown product.
    shop = make_shop(spark, ORDERS + [(10, 5, 2, -3, "2023-05-02", "Delivered"), (11, 5, 99, 1, "2023-05-03", "Delivered")])
    got = rows(
        R.customer_order_value_bands(shop),
        "value_band", "orders", "customers", "realised_revenue", "avg_order_value", "revenue_share_pct",
    )
    assert got == [
        ("below 0", 1, 1, D("-60.00"), D("-60.00"), D("-6.38")),
        ("50-100", 3, 2, D("200.00"), D("66.67"), D("21.28")),
        ("100-250", 2, 1, D("250.00"), D("125.00"), D("26.60")),
        ("250-500", 2, 2, D("550.00"), D("275.00"), D("58.51")),
    ]


def test_category_revenue_growth(shop):
    # No category sells in March, so April is not compared with February.
    got = rows(
        R.category_revenue_growth(shop),
        "order_month", "category_name", "realised_revenue", "prev_month_revenue", "mom_growth_pct",
    )
    assert got == [
        ("2023-01", "Garden", D("95.00"), None, None),
        ("2023-01", "Tools", D("250.00"), None, None),
        ("2023-02", "Garden", D("55.00"), D("95.00"), D("-42.11")),
        ("2023-02", "Tools", D("100.00"), D("250.00"), D("-60.00")),
        ("2023-04", "Garden", D("50.00"), None, None),
        ("2023-04", "Tools", D("450.00"), None, None),
    ]


def test_segment_migration_over_three_quarter_ends(spark):
    # A fourth order of customer 2 on the last day of September ends the third quarter.
    shop = make_shop(spark, [*ORDERS, (10, 2, 5, 6, "2023-09-30", "Delivered")])
    june, september = dt.date(2023, 6, 30), dt.date(2023, 9, 30)
    assert [tuple(r) for r in C.rfm_segment_migration(shop).collect()] == [
        (june, "At Risk", "Lost", 1),
        (june, "At Risk", "Loyal", 1),
        (september, "At Risk", "Lost", 1),
        (september, "Lost", "Loyal", 1),
        (september, "Loyal", "At Risk", 1),
    ]
    # A day earlier, the third quarter isn't over.
    shop = make_shop(spark, [*ORDERS, (10, 2, 5, 6, "2023-09-29", "Delivered")])
    assert {r.quarter_end for r in C.rfm_segment_migration(shop).collect()} == {june}


def test_reports_read_the_lines_once(spark, tmp_path):
    """Quartiles and running shares reuse one sum of the lines."""
    shop = make_shop(spark)
    shop.orders.write.parquet(f"{tmp_path}/orders")
    shop = replace(shop, orders=spark.read.parquet(f"{tmp_path}/orders"))
    for report in (C.rfm_segments_all, C.rfm_segment_migration, P.product_abc_classification):
        df = report(shop)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert sum("FileScan" in line and "quantity" in line for line in plan.splitlines()) == 1, report.__name__


def test_new_lines_update_a_month_from_their_own_sketches(spark):
    shop = make_shop(spark)
    early = shop.orders.where("order_date < '2023-04-29'")
    kept = C.daily_buyer_sketches(early)
    # The second batch repeats the lines of 28 April, which changes nothing.
    late = C.daily_buyer_sketches(shop.orders.where("order_date >= '2023-04-28'"))
    merged = C.monthly_buyers(kept.unionByName(late)).collect()
    assert merged == C.approx_monthly_active_customers(shop).collect()
    assert [tuple(r) for r in merged] == [("2023-01", 2.0), ("2023-02", 2.0), ("2023-04", 2.0)]
