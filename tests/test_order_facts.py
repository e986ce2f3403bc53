"""Incrementally kept order facts against facts built from all history."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplake.plans import order_facts
from shoplake.plans.models import ShopModels
from shoplake.session import fresh_work_dir
from shoplake.sources import store
from shoplake.sources.raw import read_raw
from tests.builders import item, order, rows_for
from tests.compare import assert_same_rows
from tests.conftest import data_dir

D = dt.datetime


def landed(spark, folder):
    return {t: read_raw(spark, data_dir(folder), t) for t in order_facts.TABLES}


def assert_current(facts, spark, tables):
    whole = ShopModels(spark, tables=tables)
    assert_same_rows(facts.orders().collect(), whole.fct_orders.collect())
    assert_same_rows(facts.order_items().collect(), whole.fct_order_items.collect())


def test_any_order_and_repetition_of_deliveries(spark):
    tables = landed(spark, "sf0.001")
    parts = [(2024, 1), (2024, 9), (2025, 4), (2025, 12)]
    edges = [D(2000, 1, 1), *[D(y, m, 1) for y, m in parts], D(2100, 1, 1)]
    deliveries = [{t: df.where((F.col("_ingested_at") >= a) & (F.col("_ingested_at") < b)) for t, df in tables.items()}
                  for a, b in zip(edges, edges[1:])]
    random.Random(4).shuffle(deliveries)
    facts = order_facts.OrderFacts(spark, fresh_work_dir(spark, "test_order_facts"), orders_per_block=60)
    for delivery in [*deliveries, deliveries[1]]:
        facts.merge(delivery)
    assert_current(facts, spark, tables)


def test_odd_tables_at_once(spark):
    root = fresh_work_dir(spark, "test_order_facts_odd")
    found = order_facts.incremental_order_facts(spark, data_dir("odd"), root)
    assert_same_rows(found.collect(), ShopModels(spark, data_dir("odd")).fct_orders.collect())
    versions = store.committed_versions(spark, f"{root}/_record")
    order_facts.incremental_order_facts(spark, data_dir("odd"), root)  # nothing new: nothing written
    assert store.committed_versions(spark, f"{root}/_record") == versions


def night(spark, day, **tables):
    at = D(2025, 3, day)
    return {t: rows_for(spark, t, [{**r, "_ingested_at": at} for r in rows]) for t, rows in tables.items()}


def test_customer_types_and_moved_parcels_reach_other_blocks(spark):
    parcel = dict(shipment_id=900, order_id=1, carrier="x", shipped_at=D(2025, 3, 1))
    deliveries = [
        night(spark, 1, shop_orders=[order(150, 7, D(2025, 2, 5)), order(1, 8, D(2025, 2, 1))],
              order_items=[item(1, 250, 5, 1, "3.00", "1.00")], shipments=[parcel]),
        night(spark, 2, shop_orders=[order(20, 7, D(2025, 2, 3))]),  # the first order of customer 7 lands late
        night(spark, 3, shop_orders=[order(250, 7, D(2025, 3, 1))], shipments=[{**parcel, "order_id": 150}]),
        night(spark, 4, shop_orders=[order(20, 7, D(2025, 2, 3), status="cancelled")]),  # and is cancelled
    ]
    facts = order_facts.OrderFacts(spark, fresh_work_dir(spark, "test_order_types"), orders_per_block=100)
    seen = []
    for n, delivery in enumerate(deliveries):
        facts.merge(delivery)
        rows = {r.order_id: r for r in facts.orders().collect()}
        seen.append({i: r.customer_order_type for i, r in rows.items() if r.customer_id == 7})
        assert [i for i, r in rows.items() if r.shipped_at] == ([1] if n < 2 else [150])
    assert seen == [{150: "new"}, {150: "repeat", 20: "new"}, {150: "repeat", 20: "new", 250: "repeat"},
                    {150: "new", 20: "repeat", 250: "repeat"}]
    assert [r.order_item_id for r in facts.order_items().collect()] == [1]  # it landed before its order


def test_stopped_runs_are_repeated(spark, monkeypatch):
    tables, root = landed(spark, "sf0.001"), fresh_work_dir(spark, "test_order_facts_stop")
    first = {t: df.where("_ingested_at < '2025-06-01'") for t, df in tables.items()}
    order_facts.take_in_nights(order_facts.OrderFacts(spark, root), first, singly=0)
    written = []

    def stop_after(n):
        def write(self, kind, *args, **options):
            if len(written) == n:
                raise RuntimeError("stopped")
            written.append(kind)
            return original(self, kind, *args, **options)
        return write

    original = order_facts.OrderFacts._write
    for n in (2, 5, 8):
        written.clear()
        monkeypatch.setattr(order_facts.OrderFacts, "_write", stop_after(n))
        with pytest.raises(RuntimeError):
            order_facts.take_in_nights(order_facts.OrderFacts(spark, root), tables, singly=0)
        monkeypatch.undo()
        assert_current(order_facts.OrderFacts(spark, root), spark, first)
    order_facts.take_in_nights(order_facts.OrderFacts(spark, root), tables, singly=0)
    assert_current(order_facts.OrderFacts(spark, root), spark, tables)
