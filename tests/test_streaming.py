"""Streaming jobs over a small feed the test writes itself: resent copies,
lines arriving months late, NULLs and an unknown product; stopped and
restarted between two landings."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from storelens.model import Shop
from storelens.plans import operations, revenue
from storelens.streaming import feed, monthly

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)
# Made-up order lines: (order_id, customer_id, product_id, quantity, order_date, status, ingested_at)
FIRST = [
    (1, 10, 100, 2, dt.date(2024, 2, 28), "Delivered", T0),
    (1, 10, 101, 1, dt.date(2024, 2, 28), "Delivered", T0 + dt.timedelta(minutes=1)),
    (2, 11, 100, None, dt.date(2024, 2, 29), "Shipped", T0 + dt.timedelta(minutes=2)),
    (3, 12, 101, 5, dt.date(2024, 3, 1), None, T0 + dt.timedelta(minutes=3)),
    (3, 12, 101, 5, dt.date(2024, 3, 1), None, T0 + dt.timedelta(minutes=3)),
    (4, 13, 999, 4, dt.date(2024, 3, 1), "Returned", T0 + dt.timedelta(minutes=4)),
]
SECOND = [
    FIRST[0],
    (5, 10, 100, 3, dt.date(2023, 11, 15), "Delivered", T0 + dt.timedelta(days=1)),
    (6, 14, 101, 1, dt.date(2024, 3, 2), "Cancelled", T0 + dt.timedelta(days=1, minutes=5)),
    (7, 14, 100, 7, dt.date(2024, 3, 2), "Delivered", T0 + dt.timedelta(days=1, minutes=6)),
]
PRODUCTS = [(100, "Pen", 1, D("2.50"), 5), (101, "Mug", 1, D("4.00"), 9)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, feed.FEED_SCHEMA)


def _run(spark, scratch, start):
    for step, rows in enumerate((FIRST, SECOND)):
        _lines(spark, rows).write.parquet(os.path.join(scratch, "landing", f"part-{step}"))
        stream = feed.order_feed(spark, os.path.join(scratch, "landing", "*"), files_per_batch=1)
        start(stream, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")).awaitTermination()
    return os.path.join(scratch, "out")


def _batch_shop(spark):
    products = spark.createDataFrame(
        PRODUCTS, "product_id bigint, product_name string, category_id bigint, price decimal(10,2), stock int"
    )
    orders = _lines(spark, FIRST + SECOND)
    return Shop(categories=None, customers=None, products=products, orders=orders)


@pytest.fixture()
def table(spark, scratch):
    name = f"default.feed_{os.path.basename(scratch).replace('-', '_')}"
    feed.create_feed_table(spark, name, os.path.join(scratch, "table"))
    return name


def test_replaying_a_batch_adds_nothing(spark, table):
    batch = _lines(spark, FIRST)
    feed.append_new_lines(batch, table)
    feed.append_new_lines(batch, table)
    assert feed.published_lines(spark, table).count() == len(set(FIRST))


def test_stream_monthly_revenue_equals_batch_report(spark, scratch):
    shop = _batch_shop(spark)

    def start(stream, out, checkpoint):
        return monthly.start_monthly_table(monthly.monthly_revenue_state(stream, shop.products), out, checkpoint)

    got = [tuple(r) for r in monthly.read_monthly_revenue(spark, _run(spark, scratch, start)).collect()]
    want = [tuple(r) for r in revenue.monthly_revenue(shop).collect()]
    assert got == want
    assert ("2023-11", 1, D("7.50")) in got


def test_stream_return_cancel_trend_equals_batch_report(spark, scratch):
    shop = _batch_shop(spark)

    def start(stream, out, checkpoint):
        return monthly.start_monthly_table(monthly.return_cancel_state(stream), out, checkpoint)

    got = [tuple(r) for r in monthly.read_return_cancel_trend(spark, _run(spark, scratch, start)).collect()]
    assert got == [tuple(r) for r in operations.return_cancel_trend(shop).collect()]


def test_replays_with_unstamped_and_resent_lines_add_nothing(spark, table):
    # Made-up lines: one without an arrival time, one resent a day later
    # inside a batch whose arrival range also covers a new line.
    unstamped = (8, 15, 100, 1, dt.date(2024, 3, 3), "Delivered", None)
    first = FIRST + [unstamped]
    feed.append_new_lines(_lines(spark, first), table)
    feed.append_new_lines(_lines(spark, [unstamped]), table)
    later = [FIRST[1], (9, 16, 101, 2, dt.date(2024, 3, 4), "Shipped", T0 + dt.timedelta(days=2))]
    feed.append_new_lines(_lines(spark, later), table)
    feed.append_new_lines(_lines(spark, later), table)
    got = sorted(feed.published_lines(spark, table).collect(), key=lambda r: (r.order_id, r.product_id))
    assert len(got) == len(set(first + later))
    assert sorted(set(tuple(r) for r in got), key=lambda r: (r[0], r[2])) == sorted(
        set(first + later), key=lambda r: (r[0], r[2])
    )
