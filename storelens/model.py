"""The shop data model: four tables, their declared types, and the line
predicates every report shares.

A row of ``orders`` is one product line of an order. ``order_id`` repeats once
per line, so counts named "orders" in the reports are line counts unless a
report says it reduces to distinct orders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status values that mark a line as cancelled or returned ("bad" lines).
BAD_STATUSES = ("Cancelled", "Returned")

# Declared column types of the four published tables, in declared order.
CATEGORY_COLUMNS = (
    ("category_id", "bigint"),
    ("category_name", "string"),
    ("description", "string"),
)
CUSTOMER_COLUMNS = (
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("email", "string"),
    ("city", "string"),
    ("join_date", "date"),
)
PRODUCT_COLUMNS = (
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("category_id", "bigint"),
    ("price", "decimal(10,2)"),
    ("stock", "int"),
)
ORDER_COLUMNS = (
    ("order_id", "bigint"),
    ("customer_id", "bigint"),
    ("product_id", "bigint"),
    ("quantity", "int"),
    ("order_date", "date"),
    ("status", "string"),
)
# The raw order-line feed carries its arrival time as well.
ORDER_LINE_COLUMNS = ORDER_COLUMNS + (("ingested_at", "timestamp"),)


@dataclass(frozen=True)
class Shop:
    """The four shop tables as lazy DataFrames.

    ``orders`` may carry extra columns (the raw feed's ``ingested_at``);
    reports select only what they use, so the scan reads only those columns.
    """

    categories: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def conform(df: DataFrame, columns) -> DataFrame:
    """Project ``df`` onto declared columns, cast to their declared types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def is_realised(status: Column | str = "status") -> Column:
    """A realised line: status present and not exactly Cancelled or Returned.

    Unknown spellings (lower case, padded, On Hold, ...) count as realised,
    as they do in the plain ``NOT IN`` filter the reports are defined by.
    """
    status = F.col(status) if isinstance(status, str) else status
    return status.isNotNull() & ~status.isin(*BAD_STATUSES)


def is_bad(status: Column | str = "status") -> Column:
    """A bad line: status exactly Cancelled or Returned; NULL is not bad."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status.isin(*BAD_STATUSES), F.lit(False))


def month_start(day: Column | str) -> Column:
    """The first day of a date's calendar month.

    Reports group lines on this date rather than on the formatted month: it
    is a plain integer to hash and compare, and the text label is built only
    for the few grouped rows (:func:`month_label`).
    """
    return F.trunc(F.col(day) if isinstance(day, str) else day, "MM")


def month_label(month: Column | str) -> Column:
    """A month (any day of it) as the reports' ``yyyy-MM`` text."""
    return F.date_format(month, "yyyy-MM")


def realised_lines(orders: DataFrame) -> DataFrame:
    """Order lines that count as revenue (see :func:`is_realised`)."""
    return orders.where(is_realised())


# The same predicates as SQL text, for reference queries over the raw tables.
REALISED_SQL = "(status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned'))"
BAD_SQL = "(status IN ('Cancelled', 'Returned'))"
