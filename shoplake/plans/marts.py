"""Jobs returning staged models, intermediate models, marts and reports of a folder of tables.

Each job takes ``(spark, location)`` where ``location`` holds ``<table>.parquet``
files, plus keyword parameters with the warehouse defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import churn, core, finance, fulfilment, marketing, reports
from shoplake.operators.hierarchy import category_full_path as _category_full_path
from shoplake.plans.models import ShopModels
from shoplake.plans.params import AS_OF, CHURN_CUTOFF
from shoplake.session import fresh_work_dir
from shoplake.sources import store


def _models(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> ShopModels:
    return ShopModels(spark, location, as_of=as_of)


# staging
def stg_customers(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_customers


def stg_categories(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_categories


def stg_products(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_products


def stg_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_orders


def stg_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_order_items


def stg_payments(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_payments


def stg_shipments(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_shipments


def stg_web_sessions(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_web_sessions


def stg_web_events(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).stg_web_events


# intermediate
def orders_enriched(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).orders_enriched


def customer_first_order(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).customer_first_order


def session_funnel(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).session_funnel


def category_full_path(spark: SparkSession, location: str) -> DataFrame:
    return _category_full_path(_models(spark, location).stg_categories)


# core marts
def dim_customers(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, location, as_of).dim_customers


def dim_products(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, location, as_of).dim_products


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_orders


def fct_order_items(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_order_items


def dim_dates(spark: SparkSession, location: str) -> DataFrame:
    """Calendar spanning whole years around the order history (first order's year to last order's year)."""
    bounds = _models(spark, location).stg_orders.agg(
        F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    if bounds["lo"] is None:
        return core.dim_dates(spark, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    return core.dim_dates(spark, dt.date(bounds["lo"].year, 1, 1), dt.date(bounds["hi"].year + 1, 1, 1))


# finance marts
def fct_revenue_daily(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_revenue_daily


def fct_margin_by_category(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_margin_by_category


def revenue_daily_usd(spark: SparkSession, location: str) -> DataFrame:
    """Completed-order revenue by day and channel in USD, at the rate in force on each order's date."""
    m = _models(spark, location)
    return finance.revenue_daily_usd(m.fct_orders, m.raw("currency_rates"))


def fct_payments_summary(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, location, as_of).fct_payments_summary


# marketing marts
def fct_customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_customer_cohorts


def dim_customers_rfm(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, location, as_of).dim_customers_rfm("best_is_1")


def dim_customers_rfm_best_is_5(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return _models(spark, location, as_of).dim_customers_rfm("best_is_5")


def fct_funnel_daily(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_funnel_daily


def fct_channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    return _models(spark, location).fct_channel_attribution


def journey_attribution(spark: SparkSession, location: str) -> DataFrame:
    m = _models(spark, location)
    return marketing.journey_attribution(m.stg_web_events, m.stg_web_sessions, m.fct_orders)


def churn_risk_scores(spark: SparkSession, location: str, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    return churn.churn_risk(_models(spark, location).stg_orders, cutoff)


# reports
def top_products_30d(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    m = _models(spark, location, as_of)
    return reports.top_products(m.fct_order_items, m.product_categories, as_of)


def revenue_moving_average(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.revenue_moving_average(_models(spark, location).fct_revenue_daily, as_of)


def margin_moving_average(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.margin_moving_average(_models(spark, location).fct_revenue_daily, as_of)


def category_margin_report(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.category_margin_report(_models(spark, location).fct_margin_by_category, as_of)


def cohort_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return reports.cohort_heatmap(_models(spark, location).fct_customer_cohorts)


def rfm_segment_summary(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.rfm_segment_summary(_models(spark, location, as_of).dim_customers_rfm("best_is_1"))


def funnel_waterfall(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.funnel_waterfall(_models(spark, location).fct_funnel_daily, as_of)


def attribution_by_source(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.attribution_by_source(_models(spark, location).fct_channel_attribution, as_of)


def revenue_yesterday(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.revenue_yesterday(_models(spark, location).fct_revenue_daily, as_of)


def top_cannot_lose_customers(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    rfm = _models(spark, location, as_of).dim_customers_rfm("best_is_1")
    return reports.top_segment_customers(rfm, "Cannot Lose Them", 50)


def dead_inventory(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.dead_inventory(_models(spark, location, as_of).dim_products)


def ltv_by_acquisition_channel(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.ltv_by_acquisition_channel(_models(spark, location, as_of).dim_customers)


def capture_rate_by_method(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.capture_rate_by_method(_models(spark, location, as_of).fct_payments_summary)


def approx_daily_unique_visitors(spark: SparkSession, location: str, rsd: float = 0.025) -> DataFrame:
    """Events, approximate distinct known customers and approximate distinct sessions per day and source.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so the
    shuffle carries one small sketch per group and task instead of every
    distinct id. ``rsd`` is the sketch's target relative standard deviation:
    0.025 gives 2^11 registers, a standard error near 2.3%, so about 97% of
    large counts land within 5%; small counts are counted almost exactly.
    """
    m = _models(spark, location)
    events = m.stg_web_events.select("session_id", "event_date").join(
        m.stg_web_sessions.select("session_id", "customer_id", "utm_source"), "session_id", "inner")
    return events.groupBy("event_date", "utm_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_visitors"),
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions"),
    )


def revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Completed-order revenue of each revenue-bearing mart against the order fact's total.

    Each mart is reduced to one row; the reference total is one row too, copied
    once per mart name. A group by mart then pairs each total with the reference.
    """
    m = _models(spark, location)
    totals = [
        ("fct_revenue_daily", m.fct_revenue_daily, "gross_revenue"),
        ("fct_customer_cohorts", m.fct_customer_cohorts, "cohort_revenue"),
        ("fct_channel_attribution", m.fct_channel_attribution, "attributed_revenue"),
        ("dim_customers", m.dim_customers, "lifetime_revenue"),
    ]
    zero = F.lit(0).cast("decimal(22,2)")
    rows = [df.agg(F.coalesce(F.sum(c), zero).cast("decimal(22,2)").alias("amount")).select(
        F.lit(name).alias("mart"), F.lit(False).alias("is_reference"), "amount") for name, df, c in totals]
    ref = m.fct_orders.where("is_completed").agg(F.coalesce(F.sum("gross_revenue"), zero).cast("decimal(22,2)")
                                                  .alias("amount"))
    rows.append(ref.select(F.explode(F.array(*[F.lit(n) for n, _, _ in totals])).alias("mart"),
                           F.lit(True).alias("is_reference"), "amount"))
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    paired = union.groupBy("mart").agg(
        F.sum(F.when(~F.col("is_reference"), F.col("amount"))).cast("decimal(22,2)").alias("total_revenue"),
        F.sum(F.when(F.col("is_reference"), F.col("amount"))).cast("decimal(22,2)").alias("reference_revenue"),
    )
    return paired.withColumn("difference",
                             (F.col("total_revenue") - F.col("reference_revenue")).cast("decimal(22,2)"))


def monthly_books(spark: SparkSession, location: str, root: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """Month-end books; orders that do not match their payments are stored under ``root``/unmatched_orders."""
    m = _models(spark, location, as_of)
    root = root or fresh_work_dir(spark, "monthly_books")
    store.write_next(finance.unmatched_orders(m.stg_orders, m.stg_payments), f"{root}/unmatched_orders")
    return finance.monthly_books(m.stg_orders, m.stg_order_items, m.stg_payments, as_of)


def revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    """How far each day's revenue has moved since its first report, through late orders and changed statuses."""
    return finance.revenue_restatement(_models(spark, location).raw("shop_orders"))


def fulfilment_sla_breaches(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders not fully delivered within ten days, including those still under way."""
    m = _models(spark, location)
    return fulfilment.sla_breaches(m.stg_orders, m.stg_shipments, dt.datetime.combine(as_of, dt.time()))
