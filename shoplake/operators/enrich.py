"""Intermediate models shared by the marts.

Children are rolled up per parent key before they are joined, so a parent row
never fans out. Each rollup is a partial (map-side) aggregation followed by one
shuffle on the key; the joins that follow reuse that hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order: quantity, line count and revenue, cost and margin sums of staged lines."""
    return items.groupBy("order_id").agg(
        F.sum("quantity").alias("items_quantity"),
        F.count(F.lit(1)).alias("items_count"),
        F.sum("line_revenue").alias("items_revenue"),
        F.sum("line_cost").alias("items_cost"),
        F.sum("line_margin").alias("items_margin"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: latest capture time, capture/failure/refund flags and the primary captured method."""
    return payments.groupBy("order_id").agg(
        F.max(F.when(F.col("is_captured"), F.col("paid_at"))).alias("captured_at"),
        F.bool_or("is_captured").alias("has_capture"),
        F.bool_or("is_failed").alias("has_failed_attempt"),
        F.bool_or("is_refunded").alias("has_refund"),
        F.max(F.when(F.col("is_captured"), F.col("payment_method"))).alias("primary_payment_method"),
    )


def shipment_rollup(shipments: DataFrame) -> DataFrame:
    """Per order: earliest shipment and delivery and mean transit days."""
    return shipments.groupBy("order_id").agg(
        F.min("shipped_at").alias("shipped_at"),
        F.min("delivered_at").alias("delivered_at"),
        F.avg("transit_days").alias("transit_days"),
    )


ENRICHED_COLUMNS = [
    "order_id", "customer_id", "order_ts", "order_date", "order_status", "order_channel", "currency",
    "subtotal_amount", "shipping_amount", "tax_amount", "discount_amount", "gross_amount",
    "items_quantity", "items_count", "items_revenue", "items_cost", "items_margin",
    "captured_at", "has_capture", "has_failed_attempt", "has_refund", "primary_payment_method",
    "shipped_at", "delivered_at", "transit_days", "is_completed", "is_cancelled", "is_refunded",
]


def orders_enriched(orders: DataFrame, items: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per staged order with its lines, payments and shipments rolled up.

    An order without children of a kind has NULL in that kind's columns.
    Children of unknown orders find no order and drop out.
    """
    joined = (
        orders.join(order_item_rollup(items), "order_id", "left")
        .join(payment_rollup(payments), "order_id", "left")
        .join(shipment_rollup(shipments), "order_id", "left")
    )
    return joined.select(*ENRICHED_COLUMNS)


def customer_first_order(orders: DataFrame) -> DataFrame:
    """Each customer's earliest completed order time and date; no row without a completed order."""
    first = orders.where("is_completed").groupBy("customer_id").agg(F.min("order_ts").alias("first_order_ts"))
    return first.select("customer_id", "first_order_ts", F.to_date("first_order_ts").alias("first_order_date"))


SESSION_COLUMNS = [
    "session_id", "customer_id", "started_at", "session_date", "device", "utm_source", "utm_medium",
    "utm_campaign", "is_anonymous", "session_minutes",
]
FUNNEL_FLAGS = [
    ("reached_page_view", "page_view"),
    ("reached_product_view", "view_product"),
    ("reached_add_to_cart", "add_to_cart"),
    ("reached_checkout", "checkout_start"),
    ("reached_purchase", "purchase"),
]


def session_event_rollup(events: DataFrame) -> DataFrame:
    """Per session: which funnel stages its events reached, its event count and purchased order."""
    name = F.col("event_name")
    return events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        *[F.bool_or(name == stage).alias(flag) for flag, stage in FUNNEL_FLAGS],
        F.count(F.lit(1)).alias("event_count"),
        F.max(F.when(name == "purchase", F.col("order_id"))).alias("purchase_order_id"),
    )


def session_funnel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per staged session with its funnel flags (presence, not order) and event count.

    A session without events gets false flags and 0; events of unknown sessions drop out.
    """
    rolled = session_event_rollup(events)
    joined = sessions.select(*SESSION_COLUMNS).join(rolled, "session_id", "left")
    return joined.select(
        *SESSION_COLUMNS,
        *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag, _ in FUNNEL_FLAGS],
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        "purchase_order_id",
    )
