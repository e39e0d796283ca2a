"""Every report against its reference SQL run by DuckDB on the same files."""

import pytest

from storelens import jobs
from storelens.plans import customers, operations, products, revenue
from tests.oracle import data_dir, duck_rows, same_rows, spark_rows

# Each report's SQL stands beside it, under the report's name.
REFERENCE_SQL = {
    name.removesuffix("_SQL").lower(): sql
    for module in (customers, operations, products, revenue)
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and hasattr(jobs, name.removesuffix("_SQL").lower())
} | {"churned_customers": customers.churned_customers_sql(jobs.CHURN_AS_OF)}

# Reports whose row order is fully determined by their sort keys.
ORDERED = {
    "monthly_revenue", "monthly_revenue_growth", "cumulative_revenue", "top_customers",
    "rfm_segments", "lapsed_customers", "monthly_signups", "top_products",
    "low_stock_demand", "product_cancel_rates", "monthly_avg_order_value", "yearly_revenue",
    "order_size_distribution", "seasonal_revenue", "acquisition_trend", "return_cancel_trend",
    "monthly_kpi_trend", "monthly_category_revenue", "top_products_per_category",
    "monthly_cohort_retention", "customer_order_value_bands", "category_revenue_growth",
    "rfm_segment_migration",
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference(spark, name, scale):
    location = data_dir(scale)
    got = spark_rows(getattr(jobs, name)(spark, location))
    want = duck_rows(location, REFERENCE_SQL[name])
    ok, why = same_rows(got, want, ordered=name in ORDERED)
    assert ok, why


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segments_all", "product_abc_classification", "clv_by_cohort", "basket_affinity",
        "customer_profile", "monthly_cohort_retention", "category_abc_classification",
        "customer_order_value_bands", "category_revenue_growth", "rfm_segment_migration",
    ],
)
def test_scaled_reports_match_reference(spark, name):
    location = data_dir("sf0.01")
    ok, why = same_rows(spark_rows(getattr(jobs, name)(spark, location)), duck_rows(location, REFERENCE_SQL[name]))
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_reports_agree(spark, scale):
    location = data_dir(scale)
    total = duck_rows(
        location,
        "SELECT SUM(l.quantity * p.price) FROM shop_order_lines l JOIN shop_products p USING (product_id) "
        "WHERE l.status IS NOT NULL AND l.status NOT IN ('Cancelled', 'Returned')",
    )[0][0]
    assert sum(r.realised_revenue for r in jobs.monthly_revenue(spark, location).collect()) == total
    assert sum(r.revenue for r in jobs.seasonal_revenue(spark, location).collect()) == total
    assert jobs.cumulative_revenue(spark, location).collect()[-1].cumulative_revenue == total
    assert jobs.revenue_overview(spark, location).first().realised_revenue == total
    assert jobs.executive_dashboard(spark, location).first().realised_revenue == total
    impact = {r.metric: r.value for r in jobs.financial_impact_bad_orders(spark, location).collect()}
    assert impact["Total Realised Revenue"] == total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_active_customers_within_error(spark, scale):
    location = data_dir(scale)
    got = dict(spark_rows(jobs.approx_monthly_active_customers(spark, location)))
    want = dict(duck_rows(
        location,
        "SELECT strftime(order_date, '%Y-%m'), COUNT(DISTINCT customer_id) FROM shop_order_lines "
        "WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned') GROUP BY 1",
    ))
    assert got.keys() == want.keys()
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact


def test_results_do_not_depend_on_partitioning(spark):
    location = data_dir("odd")
    first = sorted(spark_rows(jobs.rfm_segments_all(spark, location)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(spark_rows(jobs.rfm_segments_all(spark, location))) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
