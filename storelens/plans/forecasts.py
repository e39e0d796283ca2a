"""Forecasts learned from the order lines: who will stay away, and how much stock will be needed.

Both learn from the past as it looked on earlier days and from what came after
those days. A forecast for a day uses no line dated later, so it can be judged
by what then happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.model import Shop, realised_lines
from storelens.session import checkpoint_dir

# What tells customers apart on a day: order days so far, in the last quarter and year, days since the last and the first, and order days a quarter.
CHURN_FEATURES = {
    "_days": "ln(days)",
    "_quarter": "ln(1 + quarter)",
    "_year": "ln(1 + year)",
    "_last": "ln(1 + last)",
    "_first": "ln(1 + first)",
    "_rate": "ln(1 + 90 * days / (first + 30))",
}


def _past_days(shop: Shop, horizon: int, states: int) -> DataFrame:
    """Each buyer's orders as they stood on ``states`` days, ``horizon`` days apart, the last of all lines first.

    ``bought`` tells whether the customer had a realised line in the
    ``horizon`` days after that day.
    """
    end = shop.orders.agg(F.max("order_date").alias("_end"))
    days = realised_lines(shop.orders).select("customer_id", "order_date").distinct().crossJoin(F.broadcast(end))
    age = F.datediff("_end", "order_date")
    held = []
    for state in range(states):
        past = age - horizon * state
        figures = {
            "state": F.lit(state),
            "days": F.count_if(past >= 0),
            "quarter": F.count_if((past >= 0) & (past < 90)),
            "year": F.count_if((past >= 0) & (past < 365)),
            "last": F.min(F.when(past >= 0, past)),
            "first": F.max(past),
            "bought": F.count_if((past < 0) & (past >= -horizon)) > 0,
        }
        held.append(F.struct(*[column.alias(name) for name, column in figures.items()]))
    each = days.groupBy("customer_id", "_end").agg(F.array(*held).alias("_states")).join(shop.customers, "customer_id", "left_semi")
    as_of = F.date_sub("_end", F.col("state") * horizon).alias("as_of")
    return each.select("customer_id", "_end", F.inline("_states")).where("days > 0").select("*", as_of)


def churn_risk(shop: Shop, horizon: int = 90) -> DataFrame:
    """The probability that each buyer has no realised line in the next
    ``horizon`` days: ``as_of, customer_id, churn_probability``.

    Scores are given for the last order date and for the day ``horizon``
    days before. Each day's model, a logistic regression, is learned from how
    customers stood ``horizon`` days earlier and who of them bought since.
    Without such customers the probability is one half.
    """
    checkpoint_dir(shop.orders.sparkSession)
    # A few rows per buyer; the models pass over them many times.
    rows = _past_days(shop, horizon, states=3).checkpoint()
    learner = Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_stays_away", probabilityCol="_chances", regParam=1e-3),
    ])
    rows = rows.select("as_of", "customer_id", "state", (~F.col("bought")).cast("double").alias("_stays_away"), *[F.expr(text).alias(name) for name, text in CHURN_FEATURES.items()])
    scored = []
    for state in (0, 1):
        now, before = rows.where(F.col("state") == state), rows.where(F.col("state") == state + 1)
        if before.isEmpty():
            scored.append(now.select("as_of", "customer_id", F.lit(0.5).alias("churn_probability")))
        else:
            chance = vector_to_array("_chances")[1].alias("churn_probability")
            scored.append(learner.fit(before).transform(now).select("as_of", "customer_id", chance))
    return reduce(DataFrame.unionByName, scored)


def reorder_levels(shop: Shop, horizon: int = 14, cover: float = 0.95, periods: int = 13) -> DataFrame:
    """The stock of each product that covers the demand of the next ``horizon``
    days with probability ``cover``: ``as_of, product_id, reorder_level``.

    Levels are given for the last order date and for the day ``horizon``
    days before. Products are grouped by how many lines they had a day so
    far. A group's level is the quantile of what its products sold in each of
    the ``periods`` periods before, so that it allows for the rare large order
    that an average hides. A group without a past gets the level of all.
    """
    span = shop.orders.agg(F.max("order_date").alias("_end"), F.min("order_date").alias("_start"))
    lines = realised_lines(shop.orders).join(shop.products, "product_id", "left_semi").crossJoin(F.broadcast(span))
    # Period 0 ends on the last order date; the state before it is what was known when it began.
    period = F.floor(F.datediff("_end", "order_date") / horizon).alias("_period")
    sold = lines.groupBy("product_id", "_end", "_start", period).agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.coalesce("quantity", F.lit(0))).alias("_units"))
    states = [
        F.expr(f"struct({state} AS state, sum(if(_period >= {state}, _lines, 0)) AS seen, sum(if(_period = {state} - 1, _units, 0)) AS demand)")
        for state in range(periods + 2)
    ]
    rows = sold.groupBy("product_id", "_end", "_start").agg(F.array(*states).alias("_states")).select("product_id", "_end", "_start", F.inline("_states")).where("seen > 0")
    as_of = F.date_sub("_end", F.col("state") * horizon)
    usual = F.col("seen") * horizon / (F.datediff(as_of, "_start") + 1)
    rows = rows.select("product_id", "state", "demand", as_of.alias("as_of"), usual.alias("_usual"), F.round(2 * F.log2(usual)).alias("_group"))
    learned = rows.select("_group", "demand", F.explode(F.expr(f"filter(array(0, 1), now -> state BETWEEN now + 1 AND now + {periods})")).alias("_now"))
    level = F.percentile_approx("demand", cover, 10_000)
    # A few dozen groups for each of the two days.
    groups = F.broadcast(learned.groupBy("_now", F.col("_group").alias("_of")).agg(level.alias("_level")))
    every = F.broadcast(learned.groupBy(F.col("_now").alias("_day")).agg(level.alias("_any")))
    now = rows.where("state <= 1")
    found = now.join(groups, (F.col("state") == F.col("_now")) & (F.col("_group") == F.col("_of")), "left").join(every, F.col("state") == F.col("_day"), "left")
    return found.select("as_of", "product_id", F.greatest(F.coalesce("_level", "_any", F.ceil("_usual")), F.lit(0)).cast("bigint").alias("reorder_level"))
