"""Small landed tables built in tests, with every unlisted column NULL."""

import datetime as dt
from decimal import Decimal

from shoplake.plans.models import ShopModels
from shoplake.sources.schemas import RAW_DDL, raw_schema

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def rows_for(spark, table, rows):
    schema = raw_schema(table)
    names = schema.fieldNames()
    full = []
    for r in rows:
        r = dict(r)
        if "_ingested_at" in names:
            r.setdefault("_ingested_at", T0)
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def models(spark, as_of=dt.date(2025, 7, 1), **tables):
    frames = {t: rows_for(spark, t, tables.get(t, [])) for t in RAW_DDL}
    return ShopModels(spark, tables=frames, as_of=as_of)


def order(order_id, customer_id, ts, status="delivered", subtotal="10.00", total="10.00", **kw):
    return dict(order_id=order_id, customer_id=customer_id, order_ts=ts, status=status,
                subtotal=Decimal(subtotal), shipping_amount=Decimal("0"), tax_amount=Decimal("0"),
                discount_amount=Decimal("0"), grand_total=Decimal(total), **kw)


def item(item_id, order_id, product_id, qty, price, cost, total=None):
    price, cost = Decimal(price), Decimal(cost)
    return dict(order_item_id=item_id, order_id=order_id, product_id=product_id, quantity=qty, unit_price=price,
                unit_cost=cost, line_total=Decimal(total) if total is not None else price * qty)


def customer(cid, first="ann", last="lee", **kw):
    return dict(customer_id=cid, email=f"c{cid}@shop.test", first_name=first, last_name=last,
                signup_ts=dt.datetime(2023, 1, 1), **kw)
