"""Forecasts judged by what happened next, and that they don't look ahead."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from storelens.model import realised_lines
from storelens.plans import forecasts
from storelens.sources.tables import read_shop
from tests.oracle import data_dir
from tests.test_golden import make_shop


@pytest.fixture(scope="module")
def shop(spark):
    return read_shop(spark, data_dir("sf0.01"))


def earlier(rows):
    """The rows of the earlier of the two days, by key."""
    day = min(r.as_of for r in rows)
    return day, {r[1]: r[2] for r in rows if r.as_of == day}


def unseen(shop, day):
    """The shop with made-up later lines: only their dates are kept, so that the days stay the same."""
    late = F.col("order_date") > F.lit(day)
    orders = shop.orders.withColumn("status", F.when(late, F.lit("Cancelled")).otherwise(F.col("status")))
    return replace(shop, orders=orders)


def test_churn_risk(spark, shop):
    day, risk = earlier(forecasts.churn_risk(shop).collect())
    after = realised_lines(shop.orders).where(F.col("order_date") > F.lit(day)).select("customer_id").distinct()
    back = {r.customer_id for r in after.collect()}
    left = {customer: float(customer not in back) for customer in risk}
    share = sum(left.values()) / len(left)
    assert len(risk) >= 1000 and all(0 <= p <= 1 for p in risk.values())
    assert sum((risk[c] - left[c]) ** 2 for c in risk) <= 0.96 * sum((share - left[c]) ** 2 for c in risk)
    order = {c: place for place, c in enumerate(sorted(risk, key=risk.get))}
    gone = [order[c] for c in risk if left[c]]
    ahead = sum(gone) - len(gone) * (len(gone) - 1) / 2
    assert ahead >= 0.6 * len(gone) * (len(risk) - len(gone))
    again = earlier(forecasts.churn_risk(unseen(shop, day)).collect())
    assert again[0] == day and again[1] == pytest.approx(risk)


def test_reorder_levels(spark, shop):
    day, level = earlier(forecasts.reorder_levels(shop).collect())
    lines = realised_lines(shop.orders).groupBy("product_id")
    units = lines.agg(*[F.sum(F.when(F.col("order_date") > F.lit(day) if late else F.col("order_date") <= F.lit(day), F.col("quantity"))).alias(name) for name, late in (("next", True), ("past", False))])
    sold = {r.product_id: (r.next or 0, r.past or 0) for r in units.collect()}
    days = (day - shop.orders.agg(F.min("order_date")).first()[0]).days + 1

    def cost(held):
        return sum(19 * max(sold[p][0] - held[p], 0) + max(held[p] - sold[p][0], 0) for p in level)

    assert len(level) >= 500 and min(level.values()) >= 0
    assert sum(sold[p][0] <= level[p] for p in level) >= 0.88 * len(level)
    assert cost(level) <= 0.95 * cost({p: 14 * sold[p][1] / days for p in level})
    assert earlier(forecasts.reorder_levels(unseen(shop, day)).collect()) == (day, level)


def test_short_histories(spark):
    for orders in ([], [(1, 1, 1, 3, "2023-01-31", "Shipped"), (2, 99, 99, None, "2023-01-31", "Shipped")]):
        shop = make_shop(spark, orders)
        assert [r.churn_probability for r in forecasts.churn_risk(shop).collect()] == [0.5] * bool(orders)
        assert [(r.product_id, r.reorder_level) for r in forecasts.reorder_levels(shop).collect()] == [(1, 14)] * bool(orders)
