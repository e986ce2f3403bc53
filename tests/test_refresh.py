"""The nightly job publishes a clean run and keeps the published run when an audit fails."""

import datetime as dt
from decimal import Decimal

from shoplake.plans import refresh
from shoplake.session import fresh_work_dir
from shoplake.sources.schemas import RAW_DDL
from tests.builders import customer, item, order, rows_for

D = dt.datetime


def clean_tables():
    # A small, fully consistent shop made up for the test.
    events = [dict(event_id=i + 1, session_id="s1", event_ts=D(2025, 6, 10, 10, i), event_name=name,
                   order_id=1 if name == "purchase" else None)
              for i, name in enumerate(["page_view", "view_product", "add_to_cart", "checkout_start", "purchase"])]
    return {
        "customers": [customer(1, first="ann", last="lee", country="se", city="ostreva", marketing_channel="email",
                               is_active=True)],
        "categories": [dict(category_id=1, category_name="home"), dict(category_id=2, category_name="home kids",
                                                                       parent_id=1)],
        "products": [dict(product_id=1, sku="SKU-1", product_name="lamp", category_id=2, unit_price=Decimal("10.00"),
                          unit_cost=Decimal("4.00"), is_active=True, created_at=D(2024, 1, 1),
                          updated_at=D(2024, 1, 1))],
        "shop_orders": [order(1, 1, D(2025, 6, 10, 11), subtotal="20.00", total="20.00", channel="web",
                              currency="USD")],
        "order_items": [item(1, 1, 1, 2, "10.00", "4.00")],
        "payments": [dict(payment_id=1, order_id=1, payment_method="card", payment_status="captured",
                          amount=Decimal("20.00"), paid_at=D(2025, 6, 10, 11, 5))],
        "shipments": [dict(shipment_id=1, order_id=1, carrier="UPS", shipped_at=D(2025, 6, 11),
                           delivered_at=D(2025, 6, 13), tracking_no="T1")],
        "web_sessions": [dict(session_id="s1", customer_id=1, started_at=D(2025, 6, 10, 10), ended_at=D(2025, 6, 10, 11),
                              device="desktop", utm_source="google", utm_medium="cpc", utm_campaign="brand")],
        "web_events": events,
        "currency_rates": [dict(currency_code="EUR", rate=Decimal("1.08"), rate_date=dt.date(2025, 6, 1))],
    }


def write_tables(spark, tables):
    location = fresh_work_dir(spark, "test_refresh_input")
    for name in RAW_DDL:
        rows_for(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{location}/{name}.parquet")
    return location


def test_clean_run_publishes_and_failed_audit_keeps_it(spark):
    target = fresh_work_dir(spark, "test_refresh_target")
    tables = clean_tables()
    report = refresh.refresh_marts(spark, write_tables(spark, tables), target)
    failing = [r.check_name for r in report.collect() if r.status != "pass"]
    assert failing == [] and report.count() == 139
    first = refresh.published_run(spark, target)
    assert first is not None and refresh.read_published(spark, target, "fct_revenue_daily").count() == 1

    tables["shop_orders"].append(order(2, 1, D(2025, 6, 12), status="Delivered"))
    from shoplake.__main__ import main

    dirty = write_tables(spark, tables)
    assert main(["refresh", "--location", dirty, "--target", fresh_work_dir(spark, "test_cli")], spark=spark) == 1
    report = refresh.refresh_marts(spark, dirty, target)
    failing = {r.check_name for r in report.collect() if r.status != "pass"}
    assert "accepted_values_shop_orders_status" in failing
    assert not report.first().published
    assert refresh.published_run(spark, target) == first
    assert "fct_orders" in refresh.register_views(spark, target)
    assert spark.sql("SELECT count(*) FROM fct_orders").first()[0] == 1
    from shoplake.operators import reports

    stored = refresh.published_models(spark, target)
    top = reports.top_products(stored.fct_order_items, stored.product_categories, dt.date(2025, 7, 1)).collect()
    assert [(r.sku, r.units, r.revenue) for r in top] == [("SKU-1", 2, Decimal("20.00"))]


def test_landed_tables_are_reduced_to_current_rows_once(spark):
    from pyspark.sql import functions as F

    from shoplake.operators import staging
    from shoplake.operators.dedup import with_current

    # Made up for the test: order 1 has an old version and two newest rows that contradict each other.
    rows = rows_for(spark, "shop_orders", [
        order(1, 1, D(2025, 6, 10), status="paid", _ingested_at=D(2025, 6, 10)),
        order(1, 1, D(2025, 6, 10), status="shipped", _ingested_at=D(2025, 6, 11)),
        order(1, 1, D(2025, 6, 10), status="refunded", _ingested_at=D(2025, 6, 11)),
        order(2, 1, D(2025, 6, 10), status="paid", _ingested_at=D(2025, 6, 10)),
        order(2, 1, D(2025, 6, 10), status="paid", _ingested_at=D(2025, 6, 10))])
    path = fresh_work_dir(spark, "test_current")
    with_current(rows, ["order_id"]).write.parquet(path)
    stored = spark.read.parquet(path)
    assert sorted((r.order_id, r.status) for r in stored.collect()) == [(1, "refunded"), (1, "shipped"), (2, "paid")]
    staged = staging.stg_orders(stored.where("_current"), versioned=False)
    assert sorted(r.order_id for r in staged.collect()) == [1, 2]
    assert staged.select(F.spark_partition_id()).count() == 2
    assert "Exchange" not in staged._jdf.queryExecution().executedPlan().toString()


def test_current_rows_are_stored_in_ranges_of_keys(spark):
    from pyspark.sql import functions as F

    from shoplake.operators.dedup import with_current

    rows = spark.range(2000).select(F.pmod(F.col("id") * 7, F.lit(1000)).alias("k"), F.lit(D(2025, 6, 1)).alias("_ingested_at"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        parts = with_current(rows, ["k"]).groupBy(F.spark_partition_id()).agg(
            F.min("k").alias("low"), F.max("k").alias("high"), F.count("*").alias("n")).orderBy("low").collect()
    finally:
        spark.conf.set(name, before)
    assert len(parts) > 1 and sum(p.n for p in parts) == 1000
    assert all(a.high < b.low for a, b in zip(parts, parts[1:]))
