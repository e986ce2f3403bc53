"""Dashboard reports over the marts: windows, pivots, sorts and top-k lists.

"Last N days" means ``date >= as_of - N`` with no upper bound. Report ratios are
NULL on a zero denominator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio


def _since(col: str, as_of: dt.date, days: int):
    return F.col(col) >= F.lit(as_of - dt.timedelta(days=days))


def top_products(order_items: DataFrame, product_categories: DataFrame, as_of: dt.date,
                 days: int = 30, k: int = 25) -> DataFrame:
    """The ``k`` products with the greatest revenue over completed lines of the last ``days`` days.

    Ties go to the smaller SKU. The final ``orderBy().limit()`` is planned as a
    per-task top-k merged on one task, so only ``k`` rows per task move.
    """
    lines = order_items.where(F.col("is_completed") & _since("order_date", as_of, days))
    prods = product_categories.select("product_id", "sku", "product_name", "parent_category_name")
    per_product = lines.join(prods, "product_id", "inner").groupBy(
        "product_id", "sku", "product_name", "parent_category_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("line_margin").cast("decimal(22,2)").alias("margin"),
    )
    return per_product.orderBy(F.col("revenue").desc(), F.col("sku").asc()).limit(k).select(
        "sku", "product_name", "parent_category_name", "units", "revenue", "margin")


def trailing_mean(revenue_daily: DataFrame, value_col: str, out_col: str, as_of: dt.date,
                  days: int = 90, rows: int = 7) -> DataFrame:
    """Daily total of ``value_col`` over all channels with a mean over this and up to ``rows - 1`` earlier rows.

    The frame counts rows, not days, so missing days are skipped and the first
    means are partial. The window has no partition: it runs on one day-grain row
    per date, which stays small whatever the order volume.
    """
    daily = revenue_daily.where(_since("order_date", as_of, days)).groupBy("order_date").agg(
        F.sum(value_col).cast("decimal(22,2)").alias(out_col))
    w = Window.orderBy("order_date").rowsBetween(-(rows - 1), 0)
    return daily.select("order_date", out_col, F.avg(F.col(out_col).cast("double")).over(w).alias("ma7"))


def revenue_moving_average(revenue_daily: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    return trailing_mean(revenue_daily, "gross_revenue", "revenue", as_of, days)


def margin_moving_average(revenue_daily: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    return trailing_mean(revenue_daily, "gross_margin", "margin", as_of, days)


def category_margin_report(margin_by_category: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Revenue, margin and their ratio per parent category over the last ``days`` days, by margin descending."""
    agg = margin_by_category.where(_since("order_date", as_of, days)).groupBy("parent_category_name").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("margin").cast("decimal(22,2)").alias("margin"),
    )
    return agg.withColumn("margin_pct", ratio("margin", "revenue", positive_only=False)).orderBy(F.col("margin").desc())


COHORT_OFFSETS = list(range(13))


def cohort_heatmap(cohorts: DataFrame, offsets: list[int] = COHORT_OFFSETS) -> DataFrame:
    """Active customers with one row per cohort month and one column ``m<k>`` per month offset.

    The pivot values are given, so Spark does not scan for them; empty cells are NULL.
    """
    shown = cohorts.where(F.col("months_since_first_order").isin(offsets))
    pivoted = shown.groupBy("cohort_month").pivot("months_since_first_order", offsets).agg(
        F.sum("active_customers"))
    return pivoted.select("cohort_month", *[F.col(str(k)).cast("bigint").alias(f"m{k}") for k in offsets])


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers and mean monetary value (2 places) per RFM segment, by mean descending."""
    agg = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("_total"))
    avg = F.round(F.col("_total").cast("decimal(22,2)") / F.col("customers").cast("decimal(20,0)"), 2)
    return agg.select("rfm_segment", "customers", avg.cast("decimal(22,2)").alias("avg_ltv")).orderBy(
        F.col("avg_ltv").desc())


FUNNEL_STAGES = ["sessions", "product_views", "add_to_carts", "checkouts", "purchases"]


def funnel_waterfall(funnel_daily: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Totals of the five funnel stages over the last ``days`` days, one row per stage in stage order."""
    totals = funnel_daily.where(_since("session_date", as_of, days)).agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in FUNNEL_STAGES])
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).alias("total"))
        for i, s in enumerate(FUNNEL_STAGES)
    ])
    return totals.select(F.inline(stages))


def attribution_by_source(attribution: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Orders, revenue and margin ratio per traffic source over the last ``days`` days, by revenue descending."""
    agg = attribution.where(_since("order_date", as_of, days)).groupBy("utm_source").agg(
        F.sum("orders_count").cast("bigint").alias("orders"),
        F.sum("attributed_revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("attributed_margin").alias("_margin"),
    )
    return agg.select("utm_source", "orders", "revenue", ratio("_margin", "revenue", positive_only=False).alias("margin_pct")).orderBy(
        F.col("revenue").desc())


def revenue_yesterday(revenue_daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily revenue rows of the day before ``as_of``."""
    return revenue_daily.where(F.col("order_date") == F.lit(as_of - dt.timedelta(days=1)))


def top_segment_customers(rfm: DataFrame, segment: str = "Cannot Lose Them", k: int = 50) -> DataFrame:
    """The ``k`` customers of ``segment`` with the greatest monetary value, ties by customer_id."""
    return rfm.where(F.col("rfm_segment") == segment).orderBy(
        F.col("monetary").desc(), F.col("customer_id").asc()).limit(k).select(
        "customer_id", "recency_days", "frequency", "monetary")


def dead_inventory(products: DataFrame) -> DataFrame:
    """SKU, name and last sale of products labelled dead inventory (sold once, not recently)."""
    return products.where(F.col("product_velocity") == "dead_inventory").select(
        "sku", "product_name", "last_sold_at")


def ltv_by_acquisition_channel(customers: DataFrame) -> DataFrame:
    """Customers and total and mean lifetime revenue per acquisition channel, highest mean first."""
    agg = customers.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").cast("decimal(22,2)").alias("total_ltv"),
    )
    avg = F.round(F.col("total_ltv") / F.col("customers").cast("decimal(20,0)"), 2).cast("decimal(22,2)")
    return agg.withColumn("avg_ltv", avg).orderBy(F.col("avg_ltv").desc())


def capture_rate_by_method(payments_summary: DataFrame) -> DataFrame:
    """Captures over attempts per payment method, summed over days (not a mean of daily rates)."""
    agg = payments_summary.groupBy("payment_method").agg(
        F.sum("attempt_count").cast("bigint").alias("attempts"),
        F.sum("captured_count").cast("bigint").alias("captures"),
    )
    return agg.withColumn("capture_rate", ratio("captures", "attempts"))
