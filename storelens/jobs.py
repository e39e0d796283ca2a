"""Runnable jobs: each reads the shop tables under a folder and returns one
report as a lazy DataFrame.

Every function takes ``(spark, location)``, where ``location`` is a folder
holding the shop tables as Parquet (``shop_order_lines.parquet`` and so on),
so they can be scheduled as they are or called from a notebook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import customers, forecasts, operations, products, revenue
from storelens.sources import dump
from storelens.sources.tables import read_shop

# The reporting day churn is measured against when a job pins it; the report
# itself defaults to the current day.
CHURN_AS_OF = "2025-09-26"


def _shop(spark: SparkSession, location: str):
    return read_shop(spark, location)


def table_counts(spark: SparkSession, location: str) -> DataFrame:
    return operations.table_counts(_shop(spark, location))


def revenue_overview(spark: SparkSession, location: str) -> DataFrame:
    return revenue.revenue_overview(_shop(spark, location))


def order_status_mix(spark: SparkSession, location: str) -> DataFrame:
    return operations.order_status_mix(_shop(spark, location))


def monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_revenue(_shop(spark, location))


def monthly_revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_shop(spark, location))


def cumulative_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.cumulative_revenue(_shop(spark, location))


def top_customers(spark: SparkSession, location: str) -> DataFrame:
    return customers.top_customers(_shop(spark, location))


def repeat_vs_one_time(spark: SparkSession, location: str) -> DataFrame:
    return customers.repeat_vs_one_time(_shop(spark, location))


def rfm_segments(spark: SparkSession, location: str) -> DataFrame:
    return customers.rfm_segments(_shop(spark, location))


def rfm_segments_all(spark: SparkSession, location: str) -> DataFrame:
    return customers.rfm_segments_all(_shop(spark, location))


def rfm_segment_migration(spark: SparkSession, location: str) -> DataFrame:
    return customers.rfm_segment_migration(_shop(spark, location))


def lapsed_customers(spark: SparkSession, location: str) -> DataFrame:
    return customers.lapsed_customers(_shop(spark, location))


def lapsed_customers_all(spark: SparkSession, location: str) -> DataFrame:
    return customers.lapsed_customers_all(_shop(spark, location))


def revenue_by_city(spark: SparkSession, location: str) -> DataFrame:
    return customers.revenue_by_city(_shop(spark, location))


def monthly_signups(spark: SparkSession, location: str) -> DataFrame:
    return customers.monthly_signups(_shop(spark, location))


def top_products(spark: SparkSession, location: str) -> DataFrame:
    return products.top_products(_shop(spark, location))


def category_performance(spark: SparkSession, location: str) -> DataFrame:
    return products.category_performance(_shop(spark, location))


def top_products_per_category(spark: SparkSession, location: str) -> DataFrame:
    return products.top_products_per_category(_shop(spark, location))


def never_ordered_products(spark: SparkSession, location: str) -> DataFrame:
    return products.never_ordered_products(_shop(spark, location))


def low_stock_demand(spark: SparkSession, location: str) -> DataFrame:
    return products.low_stock_demand(_shop(spark, location))


def product_cancel_rates(spark: SparkSession, location: str) -> DataFrame:
    return operations.product_cancel_rates(_shop(spark, location))


def monthly_avg_order_value(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_avg_order_value(_shop(spark, location))


def yearly_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.yearly_revenue(_shop(spark, location))


def order_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    return operations.order_size_distribution(_shop(spark, location))


def executive_dashboard(spark: SparkSession, location: str) -> DataFrame:
    return operations.executive_dashboard(_shop(spark, location))


def clv_by_cohort(spark: SparkSession, location: str) -> DataFrame:
    return customers.clv_by_cohort(_shop(spark, location))


def repeat_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    return products.repeat_rate_by_category(_shop(spark, location))


def churned_customers(spark: SparkSession, location: str, as_of: str = CHURN_AS_OF) -> DataFrame:
    return customers.churned_customers(_shop(spark, location), as_of=as_of)


def product_abc_classification(spark: SparkSession, location: str) -> DataFrame:
    return products.product_abc_classification(_shop(spark, location))


def high_risk_products(spark: SparkSession, location: str) -> DataFrame:
    return operations.high_risk_products(_shop(spark, location))


def inventory_risk(spark: SparkSession, location: str) -> DataFrame:
    return products.inventory_risk(_shop(spark, location))


def basket_affinity(spark: SparkSession, location: str) -> DataFrame:
    return products.basket_affinity(_shop(spark, location))


def seasonal_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.seasonal_revenue(_shop(spark, location))


def acquisition_trend(spark: SparkSession, location: str) -> DataFrame:
    return customers.acquisition_trend(_shop(spark, location))


def financial_impact_bad_orders(spark: SparkSession, location: str) -> DataFrame:
    return revenue.financial_impact_bad_orders(_shop(spark, location))


def avg_time_to_second_purchase(spark: SparkSession, location: str) -> DataFrame:
    return customers.avg_time_to_second_purchase(_shop(spark, location))


def return_cancel_trend(spark: SparkSession, location: str) -> DataFrame:
    return operations.return_cancel_trend(_shop(spark, location))


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    return customers.customer_profile(_shop(spark, location))


def product_profile(spark: SparkSession, location: str) -> DataFrame:
    return products.product_profile(_shop(spark, location))


def monthly_kpi_trend(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_kpi_trend(_shop(spark, location))


def monthly_category_revenue(spark: SparkSession, location: str) -> DataFrame:
    return revenue.monthly_category_revenue(_shop(spark, location))


def approx_monthly_active_customers(spark: SparkSession, location: str) -> DataFrame:
    return customers.approx_monthly_active_customers(_shop(spark, location))


def monthly_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return customers.monthly_cohort_retention(_shop(spark, location))


def category_abc_classification(spark: SparkSession, location: str) -> DataFrame:
    return products.category_abc_classification(_shop(spark, location))


def customer_order_value_bands(spark: SparkSession, location: str) -> DataFrame:
    return revenue.customer_order_value_bands(_shop(spark, location))


def category_revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    return revenue.category_revenue_growth(_shop(spark, location))


def product_association_rules(spark: SparkSession, location: str) -> DataFrame:
    return products.product_association_rules(_shop(spark, location))


def revenue_by_arrival_month(spark: SparkSession, location: str) -> DataFrame:
    return revenue.revenue_by_arrival_month(_shop(spark, location))


def customer_recommendations(spark: SparkSession, location: str) -> DataFrame:
    return products.customer_recommendations(_shop(spark, location))


def churn_risk(spark: SparkSession, location: str) -> DataFrame:
    return forecasts.churn_risk(_shop(spark, location))


def reorder_levels(spark: SparkSession, location: str) -> DataFrame:
    return forecasts.reorder_levels(_shop(spark, location))


# Load, validate and publish.

# Each source has a namespace of its own, so that none replaces another's orders.
SHOP_NAMESPACE = "shop"
CHECKED_NAMESPACE = "shop_checked"
EXPORT_NAMESPACE = "shop_export"
COMBINED_NAMESPACE = "all_shops"
REPORTS_NAMESPACE = "shop_reports"


def load_shop_tables(spark: SparkSession, location: str) -> DataFrame:
    """Publish the four tables, typed as declared, into the shop namespace;
    returns ``table_name, row_count`` counted from the published tables."""
    from storelens.sources.publish import save_shop

    return save_shop(spark, _shop(spark, location), SHOP_NAMESPACE)


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Violations of the declared constraints in the four source tables."""
    from storelens.plans.quality import check_constraints as check
    from storelens.sources.tables import SOURCE_TABLES

    shop = _shop(spark, location)
    tables = {
        "categories": shop.categories,
        "customers": shop.customers,
        "products": shop.products,
        "orders": shop.orders,
    }
    return check(tables, names=SOURCE_TABLES)


def quarantine_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Publish the order lines that keep the NOT NULL and status-length rules
    as ``orders`` and the others, with their reason, as
    ``order_lines_quarantine``; returns the quarantined lines."""
    from storelens.plans.quality import split_order_lines
    from storelens.sources.publish import publish_tables

    publishable, quarantined = split_order_lines(_shop(spark, location).orders)
    publish_tables(
        spark,
        {"orders": publishable, "order_lines_quarantine": quarantined},
        CHECKED_NAMESPACE,
    )
    return spark.table(f"{CHECKED_NAMESPACE}.order_lines_quarantine")


def clean_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Publish the cleaned order lines as ``clean_order_lines`` and the others,
    as received and with their reason, as ``unclean_order_lines``; returns the
    clean ones."""
    from storelens.plans.quality import clean_order_lines as clean
    from storelens.sources.publish import publish_tables

    lines, quarantined = clean(_shop(spark, location))
    publish_tables(spark, {"clean_order_lines": lines, "unclean_order_lines": quarantined}, CHECKED_NAMESPACE)
    return spark.table(f"{CHECKED_NAMESPACE}.clean_order_lines")


def _dump_lines(spark: SparkSession, location: str) -> DataFrame:
    from storelens.sources.tables import read_source

    return read_source(spark, location, "dump_lines")


def dump_categories(spark: SparkSession, location: str) -> DataFrame:
    return dump.read_dump_table(_dump_lines(spark, location), "categories")


def dump_customers(spark: SparkSession, location: str) -> DataFrame:
    return dump.read_dump_table(_dump_lines(spark, location), "customers")


def dump_products(spark: SparkSession, location: str) -> DataFrame:
    return dump.read_dump_table(_dump_lines(spark, location), "products")


def dump_orders(spark: SparkSession, location: str) -> DataFrame:
    return dump.read_dump_table(_dump_lines(spark, location), "orders")


def dump_rejected_lines(spark: SparkSession, location: str) -> DataFrame:
    return dump.rejected_lines(dump.parse_dump_lines(_dump_lines(spark, location)))


def load_from_dump(spark: SparkSession, location: str) -> DataFrame:
    """Parse the export scripts once, quarantine unparsable lines, record the
    constraint violations of the parsed tables and publish the four tables
    into the namespace of the exported shop; returns ``table_name, row_count``."""
    from storelens.plans.quality import check_constraints as check
    from storelens.sources.publish import publish_tables

    parsed = dump.stage_dump(_dump_lines(spark, location))
    written = {name: dump.dump_table(parsed, name, wide=True) for name in dump.DUMP_TABLES}
    findings = {"dump_rejected_lines": dump.rejected_lines(parsed), "dump_constraint_violations": check(written, check_order_id=True)}
    publish_tables(spark, findings, EXPORT_NAMESPACE)
    return publish_tables(spark, {name: dump.dump_table(parsed, name) for name in dump.DUMP_TABLES}, EXPORT_NAMESPACE)


def combined_sales(spark: SparkSession, location: str) -> DataFrame:
    """Publish the clean order lines of the shop and of the exported shop as
    one ``sales`` table, and the others, as received and with their reason, as
    ``quarantined_lines``; returns the sales."""
    from storelens.model import Shop
    from storelens.plans.combined import combined_sales as combine
    from storelens.sources.publish import publish_tables

    parsed = dump.stage_dump(_dump_lines(spark, location))
    exported = Shop(**{name: dump.dump_table(parsed, name) for name in dump.DUMP_TABLES})
    sales, quarantined = combine({"main": _shop(spark, location), "export": exported})
    publish_tables(spark, {"sales": sales, "quarantined_lines": quarantined}, COMBINED_NAMESPACE)
    return spark.table(f"{COMBINED_NAMESPACE}.sales")


def register_report_views(spark: SparkSession, location: str) -> DataFrame:
    """Create the thirteen view reports as ``v_<name>`` over the shop's files and list them."""
    from storelens.sources.publish import register_views
    from storelens.sources.tables import source_path

    tables = ("categories", "customers", "products", "orders")
    return register_views(spark, {name: f"parquet.`{source_path(location, name)}`" for name in tables})


def publish_report_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Save all thirty-four reports as tables; returns their row counts."""
    from storelens.sources.publish import publish_report_snapshots as publish

    return publish(spark, _shop(spark, location), REPORTS_NAMESPACE, as_of=CHURN_AS_OF)
