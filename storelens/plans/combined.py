"""One sales table for several shops."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.model import Shop
from storelens.operators.rollups import money
from storelens.plans.quality import clean_order_lines


def _plain(names: pd.Series) -> pd.Series:
    """Names that look alike become equal: no blanks around them, composed accents, lower case."""
    return names.map(lambda name: name and unicodedata.normalize("NFC", name.strip(" \t\r\n").lower()))


_plain.__annotations__ = {"names": pd.Series, "return": pd.Series}


def combined_sales(shops: dict[str, Shop]) -> tuple[DataFrame, DataFrame]:
    """``(sales, quarantined)`` order lines of all shops, by shop name.

    Every shop's lines pass the rules of :func:`clean_order_lines` against its
    own customers and products, and are priced there. Ids mean something only
    within their shop. ``category`` is the category's name in plain form, so
    that categories meet across shops; it is NULL if unknown. Quarantined lines
    stay as received, with a reason; columns that a shop lacks are NULL.
    """
    sales, quarantined = [], []
    for name, shop in shops.items():
        clean, faulty = clean_order_lines(shop)
        # Python sees only the categories, one short row each.
        categories = shop.categories.select("category_id", F.pandas_udf(_plain, "string")("category_name").alias("category"))
        products = shop.products.join(categories, "category_id", "left").select("product_id", "price", "category")
        sales.append(clean.join(products, "product_id").select(
            F.lit(name).alias("shop"), "order_id", "customer_id", "product_id", "category", "quantity", "order_date", "status",
            money(F.col("price") * F.col("quantity")).alias("amount"),
        ))
        quarantined.append(faulty.withColumn("shop", F.lit(name)))
    return reduce(DataFrame.unionByName, sales), reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), quarantined)
