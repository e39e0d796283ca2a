"""Reading the four shop tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.model import (
    CATEGORY_COLUMNS,
    CUSTOMER_COLUMNS,
    ORDER_LINE_COLUMNS,
    PRODUCT_COLUMNS,
    Shop,
    conform,
)

# File stems of the source tables inside a shop folder.
SOURCE_TABLES = {
    "categories": "shop_categories",
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_order_lines",
    "dump_lines": "shop_dump_lines",
}


def source_path(location: str, table: str) -> str:
    """Path of one source table (``categories``, ``orders``, ...) under ``location``."""
    return f"{location.rstrip('/')}/{SOURCE_TABLES[table]}.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One raw source table, exactly as stored."""
    return spark.read.parquet(source_path(location, table))


def read_shop(spark: SparkSession, location: str) -> Shop:
    """The four shop tables under ``location`` with their declared column types.

    Values pass unchanged; only types are conformed. Scans stay lazy, so each
    report reads just the columns and row groups it needs.
    """
    return Shop(
        categories=conform(read_source(spark, location, "categories"), CATEGORY_COLUMNS),
        customers=conform(read_source(spark, location, "customers"), CUSTOMER_COLUMNS),
        products=conform(read_source(spark, location, "products"), PRODUCT_COLUMNS),
        orders=conform(read_source(spark, location, "orders"), ORDER_LINE_COLUMNS),
    )
