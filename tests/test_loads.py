"""Landing, the rate lookup and the order upsert."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplake.sources import load, store
from shoplake.sources.schemas import RAW_DDL
from shoplake.session import fresh_work_dir
from tests.builders import order, rows_for
from tests.conftest import data_dir

D = dt.datetime


def test_load_raw_tables_counts_and_rerun(spark, duck_odd):
    target = fresh_work_dir(spark, "test_landing")
    report = {r.table_name: r for r in load.load_raw_tables(spark, data_dir("odd"), target,
                                                            ["shop_orders", "currency_rates"]).collect()}
    read = duck_odd.execute("SELECT count(*) FROM shop_orders").fetchone()[0]
    bad = duck_odd.execute(
        "SELECT count(*) FROM shop_orders WHERE customer_id IS NULL OR order_ts IS NULL OR status IS NULL OR "
        "subtotal IS NULL OR shipping_amount IS NULL OR tax_amount IS NULL OR discount_amount IS NULL OR "
        "grand_total IS NULL").fetchone()[0]
    assert (report["shop_orders"].rows_read, report["shop_orders"].rows_quarantined) == (read, bad)
    first = sorted(store.read_current(spark, f"{target}/shop_orders", RAW_DDL["shop_orders"]).collect())
    load.load_raw_tables(spark, data_dir("odd"), target, ["shop_orders"])
    assert store.committed_versions(spark, f"{target}/shop_orders") == [1, 2]
    assert sorted(store.read_current(spark, f"{target}/shop_orders", RAW_DDL["shop_orders"]).collect()) == first


def test_currency_csv_fails_on_malformed_value(spark):
    folder = fresh_work_dir(spark, "test_rates_csv").removeprefix("file:")
    os.makedirs(folder)
    path = os.path.join(folder, "rates.csv")
    with open(path, "w") as f:
        f.write("currency_code,rate,rate_date\nEUR,1.08,2025-01-01\nGBP,not-a-rate,2025-01-01\n")
    with pytest.raises(Exception):
        load.read_rates_csv(spark, path).collect()


def test_currency_rates_keep_case_and_drop_invalid(spark):
    rates = spark.createDataFrame(
        [("EUR", Decimal("1.08"), dt.date(2025, 1, 1)), ("eur", Decimal("1.08"), dt.date(2025, 1, 1)),
         ("EUR", Decimal("1.08"), dt.date(2025, 1, 1)), ("JPY", Decimal("-1"), dt.date(2025, 1, 1)),
         (None, Decimal("1"), dt.date(2025, 1, 1))], RAW_DDL["currency_rates"])
    assert sorted(r.currency_code for r in load.load_currency_rates(rates).collect()) == ["EUR", "eur"]


def test_upsert_is_idempotent_and_order_free(spark):
    b1 = rows_for(spark, "shop_orders", [order(1, 1, D(2025, 1, 1), status="paid", _ingested_at=D(2025, 1, 1)),
                                         order(2, 1, D(2025, 1, 1), _ingested_at=D(2025, 1, 1))])
    b2 = rows_for(spark, "shop_orders", [order(1, 1, D(2025, 1, 1), status="Shipped", _ingested_at=D(2025, 1, 3)),
                                         order(3, 2, D(2025, 1, 2), channel=None, _ingested_at=D(2025, 1, 3))])
    late = rows_for(spark, "shop_orders", [order(1, 1, D(2025, 1, 1), status="pending", _ingested_at=D(2024, 12, 31))])
    ddl = RAW_DDL["shop_orders"]
    forward = load.upsert_batches(spark, [("b1", b1), ("b2", b2), ("late", late)], fresh_work_dir(spark, "u1"),
                                  ["order_id"], ddl)
    backward = load.upsert_batches(spark, [("late", late), ("b2", b2), ("b1", b1)], fresh_work_dir(spark, "u2"),
                                   ["order_id"], ddl)
    assert sorted(forward.collect()) == sorted(backward.collect())
    assert {r.order_id: r.status for r in forward.collect()} == {1: "Shipped", 2: "delivered", 3: "delivered"}
    # A rerun after a stop: the batches already merged are skipped, the rest merged once.
    target = fresh_work_dir(spark, "u3")
    load.upsert_batches(spark, [("b1", b1)], target, ["order_id"], ddl)
    resumed = load.upsert_batches(spark, [("b1", b1), ("b2", b2), ("b2", b2)], target, ["order_id"], ddl)
    assert sorted(resumed.collect()) == sorted(load.upsert_batches(
        spark, [("b1", b1), ("b2", b2)], fresh_work_dir(spark, "u4"), ["order_id"], ddl).collect())
    assert resumed.count() == 3


def test_load_raw_conforms_validates_and_replaces(spark):
    target = fresh_work_dir(spark, "test_load_raw")
    src = spark.createDataFrame([(1, "a@x.test", D(2024, 1, 1), "extra")],
                                "customer_id bigint, email string, signup_ts timestamp_ntz, junk string")
    assert load.load_raw(src, "customers", target, run_ts=D(2025, 7, 1)) == 1
    row = store.read_current(spark, target, RAW_DDL["customers"]).first()
    assert row.is_active is True and row._ingested_at == D(2025, 7, 1) and row.first_name is None
    dup = src.unionByName(src)
    with pytest.raises(load.LoadRejected):
        load.load_raw(dup, "customers", target)
    assert store.committed_versions(spark, target) == [1]
    empty = spark.createDataFrame([], src.schema)
    assert load.load_raw(empty, "customers", target) == 0


def test_write_mart_keeps_descriptions(spark):
    target = fresh_work_dir(spark, "test_write_mart")
    df = spark.createDataFrame([(1, 2.0)], "k bigint, v double")
    v = load.write_mart(df, target, "Daily things", {"v": "value of a thing"})
    schema = spark.read.parquet(store.version_path(target, v)).schema
    assert schema["v"].metadata == {"comment": "value of a thing", "table_comment": "Daily things"}


def test_upsert_compacts_and_stays_equal(spark):
    ddl = RAW_DDL["shop_orders"]
    batches = [(f"b{i}", rows_for(spark, "shop_orders", [
        order(i % 3, 1, D(2025, 1, 1), status=f"s{i}", _ingested_at=D(2025, 1, 1 + i)),
        order(100 + i, 2, D(2025, 1, 2), _ingested_at=D(2025, 1, 1 + i))])) for i in range(7)]
    compacted = load.upsert_batches(spark, batches, fresh_work_dir(spark, "uc1"), ["order_id"], ddl, compact_every=3)
    plain = load.upsert_batches(spark, batches, fresh_work_dir(spark, "uc2"), ["order_id"], ddl, compact_every=100)
    assert sorted(compacted.collect()) == sorted(plain.collect())
    got = {r.order_id: r.status for r in compacted.collect()}
    assert got[0] == "s6" and got[1] == "s4" and got[2] == "s5" and len(got) == 10


def test_command_line_lands_tables(spark, capsys):
    from shoplake.__main__ import main

    target = fresh_work_dir(spark, "test_cli_load")
    assert main(["load", "--location", data_dir("sf0.001"), "--target", target], spark=spark) == 0
    assert "shop_orders" in capsys.readouterr().out
    assert store.current_version(spark, f"{target}/shop_orders") == 1
