"""Publishing to a namespace, views and report snapshots."""

from dataclasses import replace

import pytest

from storelens import jobs
from storelens.plans.catalog import VIEW_REPORTS
from storelens.sources.tables import read_shop
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def shop(spark):
    return read_shop(spark, data_dir("sf0.001"))


def assert_views_are_fresh(spark, shop):
    for name, report in VIEW_REPORTS.items():
        fresh = report(shop, as_of="2025-09-26") if name == "churned_customers" else report(shop)
        view = spark.table(f"v_{name}")
        assert view.dtypes == fresh.dtypes, name
        assert sorted(view.collect(), key=str) == sorted(fresh.collect(), key=str), name


def test_views_over_files(spark):
    jobs.register_report_views(spark, data_dir("sf0.001"))
    want = VIEW_REPORTS["return_cancel_trend"](read_shop(spark, data_dir("sf0.001"))).collect()
    assert spark.sql("SELECT * FROM v_return_cancel_trend").collect() == want
