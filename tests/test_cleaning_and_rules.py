"""Cleaned order lines and association rules, worked out by hand."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from storelens.plans import products
from storelens.plans.combined import combined_sales
from storelens.plans.products import CUSTOMER_RECOMMENDATIONS_SQL, PRODUCT_ASSOCIATION_RULES_SQL, customer_recommendations, product_association_rules
from storelens.sources.tables import read_shop
from tests.test_golden import make_shop


def held_while_reading(lines):
    """Whether lines are collected by order in the tasks that read them, whose memory grows with their files."""
    _, dealt, below = lines._jdf.queryExecution().executedPlan().toString().partition("REPARTITION_BY_COL")
    return not dealt or "keys=[order_id" in below


def test_association_rules(spark):
    # Baskets: {1, 2} twice, {1}, {3}; the cancelled and the unknown product don't count.
    bought = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3), (4, 99)]
    orders = [(o, 1, p, 1, "2023-01-31", "Shipped") for o, p in bought] + [(3, 1, 2, 1, "2023-01-31", "Cancelled")]
    got = product_association_rules(make_shop(spark, orders), min_orders=2)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 2, "Hammer", "Saw", 2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        (2, 1, "Saw", "Hammer", 2, 0.5, 1.0, pytest.approx(4 / 3)),
    ]


def test_association_rules_match_sql(spark):
    import duckdb

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    db = duckdb.connect()
    for name in ("shop_order_lines", "shop_products"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = sorted(db.execute(PRODUCT_ASSOCIATION_RULES_SQL).fetchall())
    got = sorted(tuple(r) for r in product_association_rules(read_shop(spark, folder)).collect())
    assert [r[:5] for r in got] == [r[:5] for r in want] and len(got) > 0
    assert all(a == pytest.approx(b) for g, w in zip(got, want) for a, b in zip(g[5:], w[5:]))


@pytest.mark.parametrize(("listed", "many"), [(16, 1000), (2, 3)])
def test_customer_recommendations(spark, monkeypatch, listed, many):
    """Suggestions match the SQL, also where lists are cut and large customers are dealt into parts."""
    import duckdb

    monkeypatch.setattr(products, "LISTED", listed)
    monkeypatch.setattr(products, "MANY_BOUGHT", many)
    # Made-up orders of 2 to 5 of 24 products; customer 1 places every fourth one.
    bought = [(o, 1 if o % 4 == 0 else 2 + o % 60, (o * o + k * (o % 7 + 1)) % 24) for o in range(1500) for k in range(2 + o % 4)]
    shop = make_shop(spark, [(o, c, p, 1, "2023-01-31", "Shipped") for o, c, p in bought])
    shop = replace(
        shop,
        customers=spark.range(1, 60).withColumnRenamed("id", "customer_id"),
        products=spark.range(23).selectExpr("id AS product_id", "concat('Product ', id) AS product_name"),
    )
    db = duckdb.connect()
    for name, table in (("shop_order_lines", shop.orders), ("shop_products", shop.products), ("shop_customers", shop.customers)):
        db.register(name, table.toPandas())
    got = customer_recommendations(shop)
    want = sorted(db.execute(CUSTOMER_RECOMMENDATIONS_SQL).fetchall())
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_suggestions_travel_in_lists(spark):
    """Companions are unpacked only after they were sent to their customers."""
    plan = customer_recommendations(make_shop(spark))._jdf.queryExecution().executedPlan().toString()
    unpacked, sent, _ = plan.partition("REPARTITION_BY_NUM")
    assert sent and "inline(arrays_zip" in unpacked


def test_combined_sales(spark):
    """Both shops use the same ids; names that look alike meet."""
    lines = [(1, 1, 1, 2, "2023-01-31", " delivered\t"), (1, 1, 1, 2, "2023-01-31", "Delivered"), (3, 99, 1, 1, "2023-01-31", "Shipped"), (4, 1, 3, 1, "2023-01-31", "Returned")]
    main, export = make_shop(spark, lines), make_shop(spark, lines[:1])
    # Made-up spellings: a decomposed accent and upper case against a composed one and blanks.
    main = replace(main, categories=main.categories.withColumn("category_name", F.lit("CAFE\u0301")))
    export = replace(export, categories=export.categories.withColumn("category_name", F.lit("\tCaf\u00e9 ")).where("category_id = 1"))
    sales, quarantined = combined_sales({"main": main, "export": export})
    assert sorted((r.shop, r.order_id, r.category, r.status, str(r.amount)) for r in sales.collect()) == [
        ("export", 1, "caf\u00e9", "Delivered", "20.00"), ("main", 1, "caf\u00e9", "Delivered", "20.00"), ("main", 4, "caf\u00e9", "Returned", "5.00"),
    ]
    assert [(r.shop, r.order_id, r.reason) for r in quarantined.collect()] == [("main", 3, "unknown_customer")]
