"""Declared schemas of the landed shop tables.

Reading with a declared schema keeps types stable whatever the files carry:
columns a file lacks read as NULL and columns it adds are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "categories": "category_id bigint, category_name string, parent_id bigint, _ingested_at timestamp_ntz",
    "products": (
        "product_id bigint, sku string, product_name string, category_id bigint, "
        "unit_price decimal(10,2), unit_cost decimal(10,2), is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, _ingested_at timestamp_ntz"
    ),
    "product_snapshots": (
        "extract_date date, product_id bigint, sku string, product_name string, category_id bigint, "
        "unit_price decimal(10,2), unit_cost decimal(10,2), is_active boolean, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "customers": (
        "customer_id bigint, email string, first_name string, last_name string, country string, "
        "city string, signup_ts timestamp_ntz, marketing_channel string, is_active boolean, "
        "_ingested_at timestamp_ntz"
    ),
    "customer_snapshots": (
        "extract_date date, customer_id bigint, email string, first_name string, last_name string, "
        "country string, city string, signup_ts timestamp_ntz, marketing_channel string, is_active boolean"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, status string, channel string, "
        "currency string, subtotal decimal(12,2), shipping_amount decimal(12,2), tax_amount decimal(12,2), "
        "discount_amount decimal(12,2), grand_total decimal(12,2), _ingested_at timestamp_ntz"
    ),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "unit_cost decimal(10,2), line_total decimal(12,2), _ingested_at timestamp_ntz"
    ),
    "payments": (
        "payment_id bigint, order_id bigint, payment_method string, payment_status string, "
        "amount decimal(12,2), paid_at timestamp_ntz, _ingested_at timestamp_ntz"
    ),
    "shipments": (
        "shipment_id bigint, order_id bigint, carrier string, shipped_at timestamp_ntz, "
        "delivered_at timestamp_ntz, tracking_no string, _ingested_at timestamp_ntz"
    ),
    "web_sessions": (
        "session_id string, customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "device string, utm_source string, utm_medium string, utm_campaign string, _ingested_at timestamp_ntz"
    ),
    "web_events": (
        "event_id bigint, session_id string, event_ts timestamp_ntz, event_name string, product_id bigint, "
        "order_id bigint, _ingested_at timestamp_ntz"
    ),
    "currency_rates": "currency_code string, rate decimal(10,6), rate_date date",
}

# Key of each landed table: the columns that identify one entity version.
# Versioned tables keep the row with the latest _ingested_at per key.
RAW_KEYS = {
    "categories": ["category_id"],
    "products": ["product_id"],
    "product_snapshots": ["extract_date", "product_id"],
    "customers": ["customer_id"],
    "customer_snapshots": ["extract_date", "customer_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_item_id"],
    "payments": ["payment_id"],
    "shipments": ["shipment_id"],
    "web_sessions": ["session_id"],
    "web_events": ["event_id"],
    "currency_rates": ["currency_code", "rate", "rate_date"],
}

# Columns the landing schema requires; a landed row lacking one is quarantined.
REQUIRED_COLUMNS = {
    "customers": ["email", "signup_ts"],
    "categories": ["category_name"],
    "products": ["sku", "product_name", "category_id", "unit_price", "unit_cost", "created_at", "updated_at"],
    "shop_orders": [
        "customer_id", "order_ts", "status", "subtotal", "shipping_amount", "tax_amount",
        "discount_amount", "grand_total",
    ],
    "order_items": ["order_id", "product_id", "quantity", "unit_price", "unit_cost", "line_total"],
    "payments": ["order_id", "payment_method", "payment_status", "amount"],
    "shipments": ["order_id"],
    "web_sessions": ["started_at"],
    "web_events": ["session_id", "event_ts", "event_name"],
    "currency_rates": ["currency_code", "rate"],
    "product_snapshots": [],
}


def raw_schema(table: str) -> StructType:
    """The declared StructType of a landed table."""
    return StructType.fromDDL(RAW_DDL[table])
