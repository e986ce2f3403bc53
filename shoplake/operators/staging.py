"""Staging models: one cleaned, current row per key of each landed table.

Each function takes the landed DataFrame and keeps its grain after reducing
versions to the latest ``_ingested_at`` per key. Rows that are already one per
key (``versioned=False``) stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import days_between, ratio, seconds_between, title_case
from shoplake.operators.dedup import latest_per_key

COMPLETED_STATUSES = ["paid", "shipped", "delivered"]


def stg_customers(customers: DataFrame, versioned: bool = True) -> DataFrame:
    c = latest_per_key(customers, ["customer_id"]) if versioned else customers
    return c.select(
        "customer_id",
        F.lower(F.trim("email")).alias("email"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.upper("country").alias("country_code"),
        title_case("city").alias("city"),
        "signup_ts",
        F.to_date("signup_ts").alias("signup_date"),
        F.coalesce("marketing_channel", F.lit("unknown")).alias("acquisition_channel"),
        "is_active",
        "_ingested_at",
    )


def stg_categories(categories: DataFrame, versioned: bool = True) -> DataFrame:
    c = latest_per_key(categories, ["category_id"]) if versioned else categories
    return c.select(
        "category_id",
        title_case("category_name").alias("category_name"),
        F.col("parent_id").alias("parent_category_id"),
    )


def stg_products(products: DataFrame, versioned: bool = True) -> DataFrame:
    p = latest_per_key(products, ["product_id"]) if versioned else products
    unit_margin = (F.col("unit_price") - F.col("unit_cost")).cast("decimal(10,2)")
    return p.select(
        "product_id", "sku", "product_name", "category_id", "unit_price", "unit_cost",
        unit_margin.alias("unit_margin"),
        ratio(unit_margin, F.col("unit_price"), on_zero=F.lit(0)).alias("margin_pct"),
        "is_active", "created_at", "updated_at",
    )


def stg_orders(orders: DataFrame, versioned: bool = True) -> DataFrame:
    o = latest_per_key(orders, ["order_id"]) if versioned else orders
    status = F.lower("status")
    return o.select(
        "order_id", "customer_id", "order_ts",
        F.to_date("order_ts").alias("order_date"),
        status.alias("order_status"),
        F.coalesce(F.lower("channel"), F.lit("unknown")).alias("order_channel"),
        F.coalesce("currency", F.lit("USD")).alias("currency"),
        F.col("subtotal").alias("subtotal_amount"),
        "shipping_amount", "tax_amount", "discount_amount",
        F.col("grand_total").alias("gross_amount"),
        F.coalesce(status.isin(COMPLETED_STATUSES), F.lit(False)).alias("is_completed"),
        F.coalesce(status == "cancelled", F.lit(False)).alias("is_cancelled"),
        F.coalesce(status == "refunded", F.lit(False)).alias("is_refunded"),
    )


def stg_order_items(items: DataFrame, versioned: bool = True) -> DataFrame:
    i = latest_per_key(items, ["order_item_id"]) if versioned else items
    line_cost = (F.col("unit_cost") * F.col("quantity")).cast("decimal(12,2)")
    return i.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost",
        F.col("line_total").alias("line_revenue"),
        line_cost.alias("line_cost"),
        (F.col("line_total") - line_cost).cast("decimal(12,2)").alias("line_margin"),
    )


def stg_payments(payments: DataFrame, versioned: bool = True) -> DataFrame:
    p = latest_per_key(payments, ["payment_id"]) if versioned else payments
    status = F.lower("payment_status")
    return p.select(
        "payment_id", "order_id",
        F.lower("payment_method").alias("payment_method"),
        status.alias("payment_status"),
        "amount", "paid_at",
        F.coalesce(status == "captured", F.lit(False)).alias("is_captured"),
        F.coalesce(status == "refunded", F.lit(False)).alias("is_refunded"),
        F.coalesce(status == "failed", F.lit(False)).alias("is_failed"),
    )


def stg_shipments(shipments: DataFrame, versioned: bool = True) -> DataFrame:
    s = latest_per_key(shipments, ["shipment_id"]) if versioned else shipments
    return s.select(
        "shipment_id", "order_id", "carrier", "shipped_at", "delivered_at", "tracking_no",
        days_between("shipped_at", "delivered_at").alias("transit_days"),
    )


def stg_web_sessions(sessions: DataFrame, versioned: bool = True) -> DataFrame:
    s = latest_per_key(sessions, ["session_id"]) if versioned else sessions
    return s.select(
        "session_id", "customer_id", "started_at", "ended_at",
        F.to_date("started_at").alias("session_date"),
        F.coalesce(F.lower("device"), F.lit("unknown")).alias("device"),
        F.coalesce(F.lower("utm_source"), F.lit("direct")).alias("utm_source"),
        F.coalesce(F.lower("utm_medium"), F.lit("none")).alias("utm_medium"),
        F.coalesce(F.lower("utm_campaign"), F.lit("none")).alias("utm_campaign"),
        (seconds_between("started_at", "ended_at") / F.lit(60.0)).alias("session_minutes"),
        F.col("customer_id").isNull().alias("is_anonymous"),
    )


def stg_web_events(events: DataFrame, versioned: bool = True) -> DataFrame:
    e = latest_per_key(events, ["event_id"]) if versioned else events
    return e.select(
        "event_id", "session_id", "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.lower("event_name").alias("event_name"),
        "product_id", "order_id",
    )
