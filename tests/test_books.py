"""Books, restated revenue, delivery promises and history coverage on small inputs with expected values."""

import datetime as dt
from decimal import Decimal

from shoplake.operators import finance, fulfilment
from shoplake.operators.history import without_open_version
from tests.builders import item, models, order

D = Decimal


def at(month, day, hour=0):
    return dt.datetime(2025, month, day, hour)


def payment(pid, order_id, amount, paid_at, status="captured"):
    return dict(payment_id=pid, order_id=order_id, payment_method="card", payment_status=status, amount=D(amount), paid_at=paid_at)


def test_books_carry_what_is_owed_and_list_unmatched_orders(spark):
    m = models(spark, shop_orders=[order(1, 1, at(5, 3), total="10.00"), order(2, 1, at(5, 9), total="7.00"),
                                   order(3, 1, at(6, 1), status="cancelled")],
               order_items=[item(1, 1, 1, 2, "5.00", "3.00")],
               payments=[payment(1, 1, "10.00", at(6, 2)), payment(2, 9, "4.00", None), payment(3, 3, "2.00", at(6, 3), "refunded")])
    books = finance.monthly_books(m.stg_orders, m.stg_order_items, m.stg_payments, dt.date(2025, 7, 1))
    assert {tuple(r) for r in books.collect()} == {
        (dt.date(2025, 5, 1), "USD", 2, D("17.00"), D("4.00"), D("0.00"), D("0.00"), D("17.00")),
        (dt.date(2025, 6, 1), "USD", 0, D("0.00"), D("0.00"), D("10.00"), D("2.00"), D("7.00")),
        (dt.date(2025, 7, 1), "unknown", 0, D("0.00"), D("0.00"), D("4.00"), D("0.00"), D("-4.00"))}
    unmatched = finance.unmatched_orders(m.stg_orders, m.stg_payments).collect()
    assert [(r.order_id, r.gross_amount, r.captured_amount) for r in unmatched] == [(2, D("7.00"), D("0.00"))]


def test_restatement_follows_late_and_changed_orders(spark):
    placed = at(5, 3, 12)
    m = models(spark, shop_orders=[
        order(1, 1, placed, status="paid", total="10.00", _ingested_at=at(5, 4, 7)),
        order(1, 1, placed, status="paid", total="10.00", _ingested_at=at(5, 4, 7)),
        order(1, 1, placed, status="cancelled", total="10.00", _ingested_at=at(5, 4, 8)),
        order(2, 1, placed, total="5.00", _ingested_at=at(5, 9)),
        order(3, 1, placed, status="paid", total="2.00", _ingested_at=at(5, 3, 13)),
        order(3, 1, at(5, 4), total="2.00", _ingested_at=at(5, 3, 14))])
    rows = {tuple(r) for r in finance.revenue_restatement(m.raw("shop_orders")).collect()}
    assert rows == {(dt.date(2025, 5, 3), 1, D("10.00"), 1, D("5.00"), D("-5.00")),
                    (dt.date(2025, 5, 4), 1, D("2.00"), 1, D("2.00"), D("0.00"))}


def test_breaches_of_the_delivery_promise(spark):
    def parcel(sid, order_id, delivered_at):
        return dict(shipment_id=sid, order_id=order_id, delivered_at=delivered_at)

    m = models(spark, shop_orders=[order(i, 1, at(6, 1)) for i in range(1, 5)] + [order(5, 1, at(6, 21))],
               shipments=[parcel(1, 1, at(6, 11)), parcel(2, 2, at(6, 5)), parcel(3, 2, at(6, 12, 12)),
                          parcel(4, 3, at(6, 5)), parcel(5, 3, None)])
    found = fulfilment.sla_breaches(m.stg_orders, m.stg_shipments, at(7, 1)).collect()
    assert {(r.order_id, r.parcels, r.breach, r.days_late) for r in found} == {
        (2, 2, "late", 1.5), (3, 2, "not_delivered", 20.0), (4, 0, "not_shipped", 20.0)}


def test_keys_without_an_open_version(spark):
    landed = spark.createDataFrame([(1,), (2,), (2,), (3,)], "product_id bigint")
    history = spark.createDataFrame([(1, at(5, 1)), (1, None), (2, at(5, 1)), (2, at(6, 1))],
                                    "product_id bigint, valid_to timestamp_ntz")
    found = without_open_version(landed, history, "product_id")
    assert {tuple(r) for r in found.collect()} == {(2, at(6, 1)), (3, None)}
