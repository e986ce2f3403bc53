"""Plan properties: pruning and pushdown reach the scan; no Python UDF or cartesian product anywhere."""

import pytest

from shoplake.plans import checks, marts
from tests.conftest import data_dir

PLANNED = ["stg_orders", "orders_enriched", "session_funnel", "dim_customers", "dim_products", "fct_orders",
           "fct_order_items", "fct_revenue_daily", "fct_margin_by_category", "fct_payments_summary",
           "fct_customer_cohorts", "fct_funnel_daily", "fct_channel_attribution", "top_products_30d",
           "revenue_moving_average", "category_margin_report", "cohort_heatmap", "funnel_waterfall",
           "attribution_by_source", "revenue_reconciliation", "approx_daily_unique_visitors", "revenue_daily_usd"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(marts, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_check_jobs_have_no_cartesian(spark):
    for fn in (checks.check_relationships, checks.check_unique_keys, checks.check_between):
        assert "CartesianProduct" not in plan_text(fn(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = marts.fct_payments_summary(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<payment_id:bigint,payment_method:string,payment_status:string,amount:decimal(12,2)," \
           "paid_at:timestamp_ntz,_ingested_at:timestamp_ntz>" in text


def test_first_row_per_key_is_limited_before_the_shuffle(spark):
    text = plan_text(marts.stg_orders(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_report_date_window_reaches_a_stored_mart_scan(spark):
    import datetime as dt

    from shoplake.operators.reports import revenue_yesterday
    from shoplake.session import fresh_work_dir

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    path = fresh_work_dir(spark, "test_pushdown") + "/fct_revenue_daily"
    marts.fct_revenue_daily(spark, data_dir("sf0.001")).write.parquet(path)
    text = plan_text(revenue_yesterday(spark.read.parquet(path), dt.date(2025, 7, 1)))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date,2025-06-30)]" in text
