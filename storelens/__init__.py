"""storelens: online-shop analytics on Apache Spark.

Every report is a function from a :class:`~storelens.model.Shop` (four lazy
DataFrames: categories, customers, products and order lines) to a lazy
DataFrame. Nothing is collected to the driver; the plans are built from
built-in Spark SQL operators so Catalyst and AQE can prune, push down and
re-plan them at cluster scale.
"""

from storelens.model import Shop

__all__ = ["Shop"]
