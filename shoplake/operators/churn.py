"""Churn risk: how likely each buying customer is to stop buying.

A logistic regression learns from the past: customers as they were at earlier times, and whether they ordered in the
window that followed. All traits and outcomes of all times come from one aggregation of the orders, so an account with
very many orders costs no more than one row per task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import wall_clock

TRAITS = ["days_since_last", "days_since_first", "log_orders", "log_recent_orders", "log_revenue", "late_for_next"]


def customers_at(orders: DataFrame, times: list[dt.datetime], window_days: int) -> DataFrame:
    """Completed orders as (customer_id, at, traits before ``at``, stayed): one row per customer and time, if any order
    came before it. ``stayed`` says whether one came within the window from that time on."""
    window = dt.timedelta(days=window_days)
    placed = F.col("order_ts")
    each = orders.where(F.col("is_completed") & F.col("customer_id").isNotNull() & (placed < wall_clock(max(times) + window)))
    each = each.select("customer_id", "order_ts", "gross_amount", F.explode(F.array(*map(wall_clock, times))).alias("at"))
    before = placed < F.col("at")
    end, recent = F.col("at") + F.make_dt_interval(F.lit(window_days)), F.col("at") - F.make_dt_interval(F.lit(window_days))
    rows = each.groupBy("customer_id", "at").agg(
        F.count_if(before).alias("n"), F.count_if(before & (placed >= recent)).alias("n_recent"),
        F.min(F.when(before, placed)).alias("first"), F.max(F.when(before, placed)).alias("last"),
        F.sum(F.when(before, F.col("gross_amount"))).cast("double").alias("revenue"),
        F.bool_or(~before & (placed < end)).alias("stayed")).where("n > 0")

    def days(earlier: str | Column, later: str | Column) -> Column:
        return F.timestamp_diff("SECOND", F.col(earlier), F.col(later)) / 86_400

    since_last, since_first = days("last", "at"), days("first", "at")
    # Days since the last order as a share of the customer's usual time between two.
    late = F.least(since_last * F.col("n") / F.greatest(since_first, F.lit(1.0)), F.lit(10.0))
    return rows.select("customer_id", "at", "stayed", *[trait.alias(name) for name, trait in zip(TRAITS, [
        since_last, since_first, F.log1p("n"), F.log1p("n_recent"), F.log1p(F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0))),
        late])])


def churn_risk(orders: DataFrame, cutoff: dt.datetime, window_days: int = 90, lessons: int = 3) -> DataFrame:
    """Customers who bought before ``cutoff``, whether they stopped, and how likely that was by what was known then.

    The model learns from the customers at the ends of the ``lessons`` windows before the cutoff's own, so that every
    outcome it learns from lies before the cutoff. Returns customer_id, churned (no completed order within the window
    from the cutoff on) and churn_probability. Where nobody or everybody left in the past, all get that smoothed rate.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    past = [cutoff - dt.timedelta(days=window_days * k) for k in range(1, lessons + 1)]
    known = customers_at(orders.where(F.col("order_ts") < wall_clock(cutoff)), past, window_days)
    known = known.withColumn("label", (~F.col("stayed")).cast("double"))
    left, n = known.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if 0 < left < n:
        examples = VectorAssembler(inputCols=TRAITS, outputCol="features").transform(known).select("features", "label")
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(examples)
        terms = [F.col(name) * float(weight) for name, weight in zip(TRAITS, model.coefficients)]
        probability = 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))
    else:
        probability = F.lit((left + 1) / (n + 2))
    now = customers_at(orders, [cutoff], window_days)
    return now.select("customer_id", (~F.col("stayed")).alias("churned"), probability.alias("churn_probability"))
