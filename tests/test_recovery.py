"""Jobs that run night after night keep every row, also after a stop between two writes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators.hierarchy import category_full_path
from shoplake.operators.joins import hot_keys, join_splitting_hot_keys
from shoplake.plans import checks, history, loads
from shoplake.session import fresh_work_dir
from shoplake.sources import load, store
from shoplake.sources.schemas import RAW_DDL, raw_schema
from shoplake.streaming import events
from tests.builders import order, rows_for
from tests.conftest import data_dir

D = dt.datetime


def deliver(spark, **tables):
    location = fresh_work_dir(spark, "test_delivery")
    for name in RAW_DDL:
        rows_for(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{location}/{name}.parquet")
    return location


def test_second_delivery_of_a_quarter_is_merged(spark):
    target = fresh_work_dir(spark, "test_orders")
    first = deliver(spark, shop_orders=[order(1, 1, D(2025, 1, 5), status="paid", _ingested_at=D(2025, 1, 6))])
    second = deliver(spark, shop_orders=[order(1, 1, D(2025, 1, 5), status="shipped", _ingested_at=D(2025, 1, 7)),
                                         order(2, 1, D(2025, 1, 6), status="paid", _ingested_at=D(2025, 1, 7))])
    loads.upsert_shop_orders(spark, first, target)
    for location in (second, first):  # the first delivery arriving again changes nothing
        rows = loads.upsert_shop_orders(spark, location, target).collect()
        assert sorted((r.order_id, r.status) for r in rows) == [(1, "shipped"), (2, "paid")]
    assert store.read_current(spark, f"{target}/_batches", load.UPSERT_LOG_DDL).count() == 2  # none is stored twice


@pytest.mark.parametrize("job", [history.snapshot_products_history, history.snapshot_customers_history])
def test_history_repeats_a_run_that_stopped_before_its_log(spark, monkeypatch, job):
    location = data_dir("sf0.001")
    expected = sorted(map(str, job(spark, location).collect()))
    # Apply the extracts one by one, and stop once after each history write.
    monkeypatch.setattr(history, "_products_rebuild", None)
    monkeypatch.setattr(history, "_customers_rebuild", None)
    root, log = fresh_work_dir(spark, "test_history"), history._log_applied
    stopped = set()

    def stop_once(session, where, applied):
        if max(applied) not in stopped:
            stopped.add(max(applied))
            raise InterruptedError
        log(session, where, applied)

    monkeypatch.setattr(history, "_log_applied", stop_once)
    for _ in range(10):
        try:
            rows = job(spark, location, root).collect()
            break
        except InterruptedError:
            continue
    assert len(stopped) > 2 and sorted(map(str, rows)) == expected


def test_hot_null_key_loses_no_rows(spark):
    big = spark.range(1000).select(F.when(F.col("id") < 500, None).otherwise(F.col("id") % 5).alias("k"), "id")
    lookup = spark.range(5).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    hot = hot_keys(big.groupBy("k").count(), "k", threshold=50)
    assert None not in hot and len(hot) == 5
    assert join_splitting_hot_keys(big, lookup, "k", "left", hot).count() == 1000
    assert join_splitting_hot_keys(big, lookup, "k", "left", [0, None]).count() == 1000


def test_extreme_margin_is_reported(spark):
    product = dict(product_id=1, sku="a", product_name="lamp", category_id=1, unit_price=Decimal("0.01"),
                   unit_cost=Decimal("20000.00"), created_at=D(2024, 1, 1), updated_at=D(2024, 1, 1))
    found = checks.check_between(spark, deliver(spark, products=[product])).collect()
    assert [(r.rule, r.value) for r in found] == [("stg_products.margin_pct", "-1999999.0000")]


def test_redelivered_event_without_time_lands_once(spark):
    root = fresh_work_dir(spark, "test_events")
    names = raw_schema("web_events").fieldNames()
    for batch, landed in enumerate([D(2025, 6, 1), D(2025, 6, 9)]):
        row = dict(event_id=1, session_id="s", event_name="view", _ingested_at=landed)
        frame = spark.createDataFrame([tuple(row.get(n) for n in names)], raw_schema("web_events"))
        events.land_event_batch(frame, batch, f"{root}/out", f"{root}/bad")
    assert events.read_landed_events(spark, f"{root}/out").count() == 1


def test_long_category_chain_is_complete(spark):
    chain = spark.createDataFrame([(i, f"c{i}", i - 1 if i else None) for i in range(8)],
                                  "category_id bigint, category_name string, parent_category_id bigint")
    assert {r.category_id: r.depth for r in category_full_path(chain).collect()} == {i: i for i in range(8)}


def test_command_line_dates_default_to_now():
    from shoplake.__main__ import parse

    args = parse(["refresh", "--location", "a", "--target", "b"])
    assert abs(args.run_ts - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=5)
    args = parse(["refresh", "--location", "a", "--target", "b", "--as-of", "2025-08-31", "--run-ts", "2025-09-01T02:00"])
    assert (args.as_of, args.run_ts) == (dt.date(2025, 8, 31), D(2025, 9, 1, 2))
    assert store.version_path("x/", 3) == "x/v=3"
