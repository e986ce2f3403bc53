"""Type-2 history against a brute-force model of the same rules."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.operators import history as h
from shoplake.plans.history import apply_extracts, _apply_customers, _apply_products
from shoplake.session import fresh_work_dir
from shoplake.sources.schemas import raw_schema
from tests.conftest import data_dir

D = dt.datetime


def _sorted(rows):
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def brute_force(extracts, key, cols, mode, tracked=()):
    """Versions as plain dicts, applying extracts in date order."""
    versions = []
    for d in sorted(extracts):
        run = dt.datetime.combine(d, dt.time())
        rows = {r[key]: r for r in extracts[d]}
        current = {v[key]: v for v in versions if v["valid_to"] is None}
        for k, v in current.items():
            if k not in rows:
                v["valid_to"] = run
        for k, r in rows.items():
            cur = current.get(k)
            known = [t for v in versions if v[key] == k for t in (v["valid_from"], v["valid_to"]) if t]
            start = r["updated_at"] if mode == "timestamp" and all(r["updated_at"] > t for t in known) else run
            if cur is None:
                versions.append({**{c: r[c] for c in cols}, "valid_from": start, "valid_to": None})
            elif mode == "timestamp" and r["updated_at"] > cur["updated_at"]:
                cur["valid_to"] = start
                versions.append({**{c: r[c] for c in cols}, "valid_from": start, "valid_to": None})
            elif mode == "check" and any(r[c] != cur[c] for c in tracked):
                cur["valid_to"] = run
                versions.append({**{c: r[c] for c in cols}, "valid_from": run, "valid_to": None})
    return _sorted(tuple(v[c] for c in [*cols, "valid_from", "valid_to"]) for v in versions)


def product(k, updated, price="10.00", name="Lamp"):
    return dict(product_id=k, sku=f"SKU-{k}", product_name=name, category_id=1, unit_price=Decimal(price),
                unit_cost=Decimal("4.00"), is_active=True, created_at=D(2024, 1, 1), updated_at=updated)


def three_batches():
    """Batch 1 lacks k%10=0; batch 2 adds them, changes k%10=1 (later timestamp) and k%10=2 (same
    timestamp), drops k%10=3; batch 3 brings k%10=3 back with a later timestamp."""
    keys = range(1, 41)
    b1 = [product(k, D(2025, 1, 1)) for k in keys if k % 10 != 0]
    b2 = []
    for k in keys:
        if k % 10 == 1:
            b2.append(product(k, D(2025, 2, 1, 12), price="12.00"))
        elif k % 10 == 2:
            b2.append(product(k, D(2025, 1, 1), name="LAMP"))
        elif k % 10 != 3:
            b2.append(product(k, D(2025, 1, 1)))
    b3 = [r for r in b2] + [product(k, D(2025, 3, 1, 6)) for k in keys if k % 10 == 3]
    return {dt.date(2025, 1, 10): b1, dt.date(2025, 2, 10): b2, dt.date(2025, 3, 10): b3}


def as_frame(spark, extracts, table):
    schema = raw_schema(table)
    rows = [tuple({**r, "extract_date": d}.get(f) for f in schema.fieldNames()) for d, rs in extracts.items()
            for r in rs]
    return spark.createDataFrame(rows, schema)


def collect_history(df, cols):
    return _sorted(tuple(r[c] for c in [*cols, "valid_from", "valid_to"]) for r in df.collect())


def test_product_history_three_batches(spark):
    extracts = three_batches()
    root = fresh_work_dir(spark, "test_product_history")
    got = apply_extracts(spark, as_frame(spark, extracts, "product_snapshots"), root, h.PRODUCT_HISTORY_DDL,
                         _apply_products)
    expected = brute_force(extracts, "product_id", h.PRODUCT_COLUMNS, "timestamp")
    assert collect_history(got, h.PRODUCT_COLUMNS) == expected
    # Versions of one key never overlap here, and rerunning over the same extracts changes nothing.
    assert h.overlapping_versions(got, "product_id").count() == 0
    again = apply_extracts(spark, as_frame(spark, extracts, "product_snapshots"), root, h.PRODUCT_HISTORY_DDL,
                           _apply_products)
    assert collect_history(again, h.PRODUCT_COLUMNS) == expected


def test_reapplying_the_last_extract_changes_nothing(spark):
    extracts = three_batches()
    last = max(extracts)
    hist = spark.createDataFrame(
        [(*t,) for t in brute_force(extracts, "product_id", h.PRODUCT_COLUMNS, "timestamp")],
        h.PRODUCT_HISTORY_DDL)
    frame = as_frame(spark, {last: extracts[last]}, "product_snapshots")
    nxt = h.apply_timestamp_snapshot(hist, frame, "product_id", h.PRODUCT_COLUMNS, dt.datetime.combine(last, dt.time()))
    assert collect_history(nxt, h.PRODUCT_COLUMNS) == collect_history(hist, h.PRODUCT_COLUMNS)


def test_conflicting_extract_is_rejected(spark):
    bad = {dt.date(2025, 1, 1): [product(1, D(2025, 1, 1)), product(1, D(2025, 1, 1), price="11.00")]}
    with pytest.raises(h.ConflictingExtractError):
        h.validated_extract(as_frame(spark, bad, "product_snapshots"), "product_id", h.PRODUCT_COLUMNS).count()


def test_customer_history_matches_brute_force_on_extracts(spark):
    snaps = spark.read.parquet(f"{data_dir('sf0.001')}/customer_snapshots.parquet")
    extracts = {}
    for r in snaps.distinct().collect():
        extracts.setdefault(r["extract_date"], []).append(r.asDict())
    root = fresh_work_dir(spark, "test_customer_history")
    got = apply_extracts(spark, snaps, root, h.CUSTOMER_HISTORY_DDL, _apply_customers)
    expected = brute_force(extracts, "customer_id", h.CUSTOMER_COLUMNS, "check", h.CUSTOMER_TRACKED)
    assert collect_history(got, h.CUSTOMER_COLUMNS) == expected


def test_product_history_matches_brute_force_on_extracts(spark):
    snaps = spark.read.parquet(f"{data_dir('sf0.01')}/product_snapshots.parquet")
    extracts = {}
    for r in snaps.collect():
        extracts.setdefault(r["extract_date"], []).append(r.asDict())
    root = fresh_work_dir(spark, "test_product_history_data")
    got = apply_extracts(spark, snaps, root, h.PRODUCT_HISTORY_DDL, _apply_products)
    assert collect_history(got, h.PRODUCT_COLUMNS) == brute_force(extracts, "product_id", h.PRODUCT_COLUMNS,
                                                                  "timestamp")


def test_point_in_time_join(spark):
    hist = spark.createDataFrame([(1, Decimal("10.00"), D(2025, 1, 1), D(2025, 2, 1)),
                                  (1, Decimal("12.00"), D(2025, 2, 1), None)],
                                 "product_id bigint, unit_price decimal(10,2), valid_from timestamp_ntz, "
                                 "valid_to timestamp_ntz")
    facts = spark.createDataFrame([(10, 1, D(2025, 1, 31, 23)), (11, 1, D(2025, 2, 1)), (12, 1, D(2024, 12, 1)),
                                   (13, None, D(2025, 3, 1))], "line bigint, product_id bigint, ts timestamp_ntz")
    got = {r.line: r.h_unit_price for r in h.join_as_of(facts, hist, "product_id", "ts").collect()}
    assert got == {10: Decimal("10.00"), 11: Decimal("12.00"), 12: None, 13: None}
    assert [r.unit_price for r in h.as_of(hist, D(2025, 2, 1)).collect()] == [Decimal("12.00")]


def test_overlap_audit_lists_equal_starts_once(spark):
    hist = spark.createDataFrame([(1, D(2025, 1, 1), D(2025, 3, 1)), (1, D(2025, 2, 1), None),
                                  (2, D(2025, 1, 1), None), (2, D(2025, 1, 1), D(2025, 1, 5)),
                                  (3, D(2025, 1, 1), D(2025, 2, 1)), (3, D(2025, 2, 1), None)],
                                 "product_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in h.overlapping_versions(hist, "product_id").collect())
    assert got == [(1, D(2025, 1, 1), D(2025, 2, 1)), (2, D(2025, 1, 1), D(2025, 1, 1))]


def test_one_pass_rebuild_equals_applying_extracts(spark):
    extracts = three_batches()
    frame = as_frame(spark, extracts, "product_snapshots")
    rebuilt = h.rebuild_timestamp_history(frame, "product_id", h.PRODUCT_COLUMNS)
    assert collect_history(rebuilt, h.PRODUCT_COLUMNS) == brute_force(extracts, "product_id", h.PRODUCT_COLUMNS,
                                                                      "timestamp")


def test_rebuild_then_incremental_equals_all_incremental(spark):
    from shoplake.plans.history import _products_rebuild

    extracts = three_batches()
    first_two = {d: extracts[d] for d in sorted(extracts)[:2]}
    root = fresh_work_dir(spark, "test_rebuild_then_apply")
    apply_extracts(spark, as_frame(spark, first_two, "product_snapshots"), root, h.PRODUCT_HISTORY_DDL,
                   _apply_products, _products_rebuild)
    got = apply_extracts(spark, as_frame(spark, extracts, "product_snapshots"), root, h.PRODUCT_HISTORY_DDL,
                         _apply_products, _products_rebuild)
    assert collect_history(got, h.PRODUCT_COLUMNS) == brute_force(extracts, "product_id", h.PRODUCT_COLUMNS,
                                                                  "timestamp")


def test_customer_rebuild_matches_brute_force(spark):
    snaps = spark.read.parquet(f"{data_dir('odd')}/customer_snapshots.parquet")
    extracts = {}
    for r in snaps.distinct().collect():
        extracts.setdefault(r["extract_date"], []).append(r.asDict())
    rebuilt = h.rebuild_check_history(snaps, "customer_id", h.CUSTOMER_COLUMNS, h.CUSTOMER_TRACKED)
    assert collect_history(rebuilt, h.CUSTOMER_COLUMNS) == brute_force(
        extracts, "customer_id", h.CUSTOMER_COLUMNS, "check", h.CUSTOMER_TRACKED)


def test_rebuild_rejects_conflicting_extract(spark):
    bad = {dt.date(2025, 1, 1): [product(1, D(2025, 1, 1)), product(1, D(2025, 1, 1), price="11.00")]}
    with pytest.raises(h.ConflictingExtractError):
        h.rebuild_timestamp_history(as_frame(spark, bad, "product_snapshots"), "product_id", h.PRODUCT_COLUMNS)


def test_city_becoming_null_opens_a_version(spark):
    def cust(city, signup=D(2024, 1, 1)):
        return dict(customer_id=1, email="a@shop.test", first_name="Ann", last_name="Lee", country="SE", city=city,
                    signup_ts=signup, marketing_channel="email", is_active=True)

    extracts = {dt.date(2025, 6, 1): [cust("Ostreva")], dt.date(2025, 6, 2): [cust(None, D(2024, 2, 2))],
                dt.date(2025, 6, 3): [cust(None)]}
    frame = as_frame(spark, extracts, "customer_snapshots")
    for hist in (h.rebuild_check_history(frame, "customer_id", h.CUSTOMER_COLUMNS, h.CUSTOMER_TRACKED),
                 apply_extracts(spark, frame, fresh_work_dir(spark, "test_city_null"), h.CUSTOMER_HISTORY_DDL,
                                _apply_customers)):
        got = sorted(((r.valid_from, r.city, r.valid_to, r.signup_ts) for r in hist.collect()), key=lambda t: t[0])
        assert got == [(D(2025, 6, 1), "Ostreva", D(2025, 6, 2), D(2024, 1, 1)),
                       (D(2025, 6, 2), None, None, D(2024, 2, 2))]


def test_returning_products_never_overlap_themselves(spark):
    import random

    pick, extracts = random.Random(5), {}
    for day in range(1, 9):
        present = [k for k in range(60) if pick.random() < 0.6]
        extracts[dt.date(2025, 1, day)] = [product(k, D(2025, 1, 1) + dt.timedelta(hours=12 * pick.randint(0, 2 * day - 2)))
                                           for k in present]
    frame = as_frame(spark, extracts, "product_snapshots")
    expected = brute_force(extracts, "product_id", h.PRODUCT_COLUMNS, "timestamp")
    rebuilt = h.rebuild_timestamp_history(frame, "product_id", h.PRODUCT_COLUMNS)
    assert collect_history(rebuilt, h.PRODUCT_COLUMNS) == expected
    applied = apply_extracts(spark, frame, fresh_work_dir(spark, "test_returning"), h.PRODUCT_HISTORY_DDL, _apply_products)
    assert collect_history(applied, h.PRODUCT_COLUMNS) == expected
    assert rebuilt.groupBy("product_id", "valid_from").count().where("count > 1").isEmpty()
