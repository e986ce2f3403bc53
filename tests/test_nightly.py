"""The whole nightly job: histories, checks, descriptions and publishing under one pointer."""

import datetime as dt

import pytest

from shoplake.plans import refresh
from shoplake.session import fresh_work_dir
from shoplake.sources import store
from tests.builders import order
from tests.compare import normalized
from tests.test_refresh import clean_tables, write_tables

AS_OF, D = dt.date(2025, 7, 1), dt.datetime


def with_extracts(spark, tables, days):
    """The shop's tables with extracts of its one product and customer, made up for the test."""
    product = {k: v for k, v in tables["products"][0].items() if k != "_ingested_at"}
    person = {k: v for k, v in tables["customers"][0].items() if k != "_ingested_at"}
    return write_tables(spark, tables | {
        "product_snapshots": [{**product, "extract_date": dt.date(2025, 6, d), "updated_at": D(2025, 6, d)} for d in days],
        "customer_snapshots": [{**person, "extract_date": dt.date(2025, 6, d), "city": f"city {d}"} for d in days]})


def seen(spark, target):
    """Everything that readers see."""
    return {name: normalized(spark.table(name).collect()) for name in refresh.register_views(spark, target)}


def test_nights_publish_together_and_keep_failing_rows(spark):
    target, tables = fresh_work_dir(spark, "test_nightly"), clean_tables()
    location = with_extracts(spark, tables, [1, 2])
    report = {r.table_name: (r.row_count, r.published) for r in refresh.run_night(spark, location, target, AS_OF).collect()}
    assert len(report) == 13 and all(published for _, published in report.values())
    assert report["fct_orders"][0] == 1 and report["snapshot_products_history"][0] == 2
    first = seen(spark, target)
    assert first["revenue_daily_usd"] and first["customer_history"]
    field = refresh.read_published(spark, target, "fct_revenue_daily").schema["gross_revenue"]
    assert field.metadata["comment"] and field.metadata["table_comment"]
    refresh.run_night(spark, location, target, AS_OF)
    assert seen(spark, target) == first
    assert store.committed_versions(spark, f"{target}/histories/products/history") == [1]

    tables["shop_orders"].append(order(2, 1, D(2025, 6, 12), status="Delivered"))
    runs = set(store.subfolders(spark, f"{target}/runs"))
    report = refresh.run_night(spark, with_extracts(spark, tables, [1, 2, 3]), target, AS_OF).collect()
    assert {r.table_name for r in report if r.published} == {"snapshot_products_history", "snapshot_customers_history"}
    now = seen(spark, target)
    assert len(now["product_history"]) == 3 and now["fct_orders"] == first["fct_orders"]
    (run,) = set(store.subfolders(spark, f"{target}/runs")) - runs
    path = f"{target}/runs/{run}"
    assert spark.read.parquet(f"{path}/_report/freshness").count() == 9
    failing = spark.read.parquet(f"{path}/_report/checks").where("status = 'fail'").collect()
    assert {r.check_name for r in failing} == set(store.subfolders(spark, f"{path}/_audit"))
    bad = spark.read.parquet(f"{path}/_audit/accepted_values_shop_orders_status").collect()
    assert [r.order_id for r in bad] == [2]


def test_a_run_stopped_anywhere_is_repeated(spark, monkeypatch):
    tables = clean_tables()
    before, after = with_extracts(spark, tables, [1]), with_extracts(spark, tables, [1, 2])
    target, straight = fresh_work_dir(spark, "test_nightly_stop"), fresh_work_dir(spark, "test_nightly_straight")
    for location in (before, after):
        refresh.run_night(spark, location, straight, AS_OF)
    refresh.run_night(spark, before, target, AS_OF)
    old, write = seen(spark, target), store.write_next
    for allowed in range(5):  # history and log of both histories, then the pointer
        calls = []

        def stopping(*args, **options):
            calls.append(args)
            if len(calls) > allowed:
                raise RuntimeError("stopped")
            return write(*args, **options)

        monkeypatch.setattr(store, "write_next", stopping)
        with pytest.raises(RuntimeError):
            refresh.run_night(spark, after, target, AS_OF)
            raise RuntimeError("nothing was left to write")
        monkeypatch.undo()
        if len(calls) <= allowed:
            break
        assert seen(spark, target) == old
    refresh.run_night(spark, after, target, AS_OF)
    assert seen(spark, target) == seen(spark, straight)


def test_contradicting_newest_rows_are_found(spark):
    from shoplake.operators.dedup import newest_rows

    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 0), (2, "a", 5), (2, "c", 5)], "k int, v string, _ingested_at int")
    assert sorted(tuple(r)[:2] for r in newest_rows(rows, ["k"]).collect()) == [(1, "a"), (2, "a"), (2, "c")]
