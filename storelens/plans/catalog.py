"""The named reports: thirteen published as views and twenty-one queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from storelens.model import Shop
from storelens.plans import customers, operations, products, revenue

Report = Callable[[Shop], DataFrame]

# Reports published as SQL views named "v_" + report name, in this order.
VIEW_REPORTS: dict[str, Report] = {
    "executive_dashboard": operations.executive_dashboard,
    "clv_by_cohort": customers.clv_by_cohort,
    "repeat_rate_by_category": products.repeat_rate_by_category,
    "churned_customers": customers.churned_customers,
    "product_abc_classification": products.product_abc_classification,
    "high_risk_products": operations.high_risk_products,
    "inventory_risk": products.inventory_risk,
    "basket_affinity": products.basket_affinity,
    "seasonal_revenue": revenue.seasonal_revenue,
    "acquisition_trend": customers.acquisition_trend,
    "financial_impact_bad_orders": revenue.financial_impact_bad_orders,
    "avg_time_to_second_purchase": customers.avg_time_to_second_purchase,
    "return_cancel_trend": operations.return_cancel_trend,
}

# Stand-alone query reports.
QUERY_REPORTS: dict[str, Report] = {
    "table_counts": operations.table_counts,
    "revenue_overview": revenue.revenue_overview,
    "order_status_mix": operations.order_status_mix,
    "monthly_revenue": revenue.monthly_revenue,
    "monthly_revenue_growth": revenue.monthly_revenue_growth,
    "cumulative_revenue": revenue.cumulative_revenue,
    "top_customers": customers.top_customers,
    "repeat_vs_one_time": customers.repeat_vs_one_time,
    "rfm_segments": customers.rfm_segments,
    "lapsed_customers": customers.lapsed_customers,
    "revenue_by_city": customers.revenue_by_city,
    "monthly_signups": customers.monthly_signups,
    "top_products": products.top_products,
    "category_performance": products.category_performance,
    "top_products_per_category": products.top_products_per_category,
    "never_ordered_products": products.never_ordered_products,
    "low_stock_demand": products.low_stock_demand,
    "product_cancel_rates": operations.product_cancel_rates,
    "monthly_avg_order_value": revenue.monthly_avg_order_value,
    "yearly_revenue": revenue.yearly_revenue,
    "order_size_distribution": operations.order_size_distribution,
}


def view_name(report: str) -> str:
    """The SQL view name a report is published under."""
    return f"v_{report}"
