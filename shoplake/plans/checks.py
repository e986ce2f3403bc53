"""Data-quality jobs over a folder of landed tables.

Checks on landed tables look at current rows: each table reduced to its latest
``_ingested_at`` row per key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio
from shoplake.operators import quality
from shoplake.operators.dedup import in_parts
from shoplake.operators.joins import broadcast_if_small
from shoplake.plans.models import ShopModels
from shoplake.plans.params import AS_OF, FRESHNESS_RUN_TS, FUTURE_ORDERS_RUN_TS
from shoplake.sources.load import current_rows
from shoplake.sources.raw import read_raw
from shoplake.sources.schemas import RAW_KEYS

SHOP_TABLES = ["customers", "categories", "products", "shop_orders", "order_items", "payments", "shipments",
               "web_sessions", "web_events"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _current(spark: SparkSession, location: str, table: str) -> DataFrame:
    return current_rows(read_raw(spark, location, table), table)


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Key values that repeat among staged rows, and e-mails shared by several current customers."""
    landed = {t: in_parts(read_raw(spark, location, t), RAW_KEYS[t]) for t in SHOP_TABLES}
    m = ShopModels(spark, tables=landed)
    targets = [
        ("stg_customers", m.stg_customers, "customer_id"),
        ("stg_products", m.stg_products, "product_id"),
        ("stg_products", m.stg_products, "sku"),
        ("stg_orders", m.stg_orders, "order_id"),
        ("stg_order_items", m.stg_order_items, "order_item_id"),
        ("stg_payments", m.stg_payments, "payment_id"),
        ("stg_shipments", m.stg_shipments, "shipment_id"),
        ("stg_web_sessions", m.stg_web_sessions, "session_id"),
        ("stg_web_events", m.stg_web_events, "event_id"),
        ("stg_categories", m.stg_categories, "category_id"),
    ]
    emails = current_rows(landed["customers"], "customers").select(F.lower(F.trim("email")).alias("email"))
    targets.append(("customers", emails, "email"))
    parts = [
        quality.check_unique(df.select(col), col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"),
            "occurrences")
        for model, df, col in targets
    ]
    return _union(parts)


NOT_NULL_COLUMNS = {
    "customers": ["email", "signup_ts"],
    "products": ["unit_price", "unit_cost"],
    "shop_orders": ["customer_id", "order_ts", "status", "grand_total"],
    "order_items": ["order_id", "product_id", "quantity"],
    "payments": ["order_id"],
    "shipments": ["order_id"],
    "web_sessions": ["started_at"],
    "web_events": ["session_id"],
}


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Per required column of each landed table, the count of current rows lacking a value (when above 0).

    Each table is scanned once: one aggregation counts the NULLs of all its columns.
    """
    parts = []
    for table, cols in NOT_NULL_COLUMNS.items():
        df = _current(spark, location, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        parts.append(counts.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "column_name",
                                                          "null_rows"))
    return _union(parts).where(F.col("null_rows") > 0)


RELATIONS = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("web_events", "session_id", "web_sessions", "session_id"),
]


def check_relationships(spark: SparkSession, location: str, hot_key_rows: int | None = None) -> DataFrame:
    """Current child rows whose non-NULL reference matches no current parent key.

    A reference value held by very many child rows (one account's orders) is
    checked against a broadcast of its parent key, so it never fills one task;
    the other values take an ordinary shuffled anti join.
    """
    from shoplake.operators.joins import HOT_KEY_ROWS, hot_keys, join_splitting_hot_keys

    threshold = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    parts = []
    for child, col, parent, field in RELATIONS:
        key = RAW_KEYS[child][0]
        child_df = _current(spark, location, child).select(key, col).where(F.col(col).isNotNull())
        parent_keys = read_raw(spark, location, parent).select(F.col(field).alias(col)).where(
            F.col(col).isNotNull()).distinct()
        if parent == "products":
            missing = child_df.join(broadcast_if_small(parent_keys), col, "left_anti")
        else:
            hot = hot_keys(child_df.groupBy(col).count(), col, threshold=threshold)
            missing = join_splitting_hot_keys(child_df, parent_keys, col, "left_anti", hot)
        parts.append(missing.select(F.lit(f"{child}.{col}").alias("relation"),
                                    F.col(key).cast("string").alias("child_key"),
                                    F.col(col).cast("string").alias("missing_value")))
    return _union(parts)


ENUM_COLUMNS = [
    ("shop_orders", "status", quality.ORDER_STATUSES),
    ("payments", "payment_status", quality.PAYMENT_STATUSES),
    ("web_events", "event_name", quality.EVENT_NAMES),
]


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Per enum column, each value outside its allowed set (exact match; NULL passes) with its row count."""
    parts = []
    for table, col, values in ENUM_COLUMNS:
        bad = quality.check_accepted_values(_current(spark, location, table).select(col), col, values)
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                F.col(col).alias("value"), "occurrences"))
    return _union(parts)


def check_between(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose value breaks a declared inclusive range, keyed by rule and row key, as text."""
    m = ShopModels(spark, location)
    # Wide enough for every share: the staged column is NULL where a share does not fit it.
    share = ratio("unit_margin", "unit_price", on_zero=F.lit(0), precision=22)
    rules = [
        ("products.unit_price", _current(spark, location, "products"), "product_id", "unit_price", 0, None),
        ("shop_orders.grand_total", _current(spark, location, "shop_orders"), "order_id", "grand_total", 0, None),
        ("order_items.quantity", _current(spark, location, "order_items"), "order_item_id", "quantity", 1, None),
        ("stg_products.margin_pct", m.stg_products.withColumn("margin_pct", share), "product_id", "margin_pct", -1, 1),
    ]
    parts = [
        quality.check_between(df.select(key, col), col, lo, hi).select(
            F.lit(rule).alias("rule"), F.col(key).cast("string").alias("row_key"),
            F.col(col).cast("string").alias("value"))
        for rule, df, key, col, lo, hi in rules
    ]
    return _union(parts)


def check_source_freshness(spark: SparkSession, location: str, run_ts: dt.datetime = FRESHNESS_RUN_TS
                           ) -> DataFrame:
    """Per landed table, the age of its newest row at ``run_ts``: warn beyond 24 hours, error beyond 48."""
    return quality.check_freshness({t: read_raw(spark, location, t).select("_ingested_at") for t in SHOP_TABLES},
                                   run_ts)


def check_order_totals(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_order_totals(ShopModels(spark, location).orders_enriched)


def check_no_future_orders(spark: SparkSession, location: str, run_ts: dt.datetime = FUTURE_ORDERS_RUN_TS
                           ) -> DataFrame:
    return quality.check_no_future_orders(ShopModels(spark, location).stg_orders, run_ts)


def check_funnel_monotonic(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_funnel_monotonic(ShopModels(spark, location).session_funnel)


def custom_checks(models: ShopModels, run_ts: dt.datetime = FUTURE_ORDERS_RUN_TS) -> dict[str, DataFrame]:
    return {
        "assert_order_totals_match_items": quality.check_order_totals(models.orders_enriched),
        "assert_no_future_orders": quality.check_no_future_orders(models.fct_orders, run_ts),
        "assert_funnel_monotonic": quality.check_funnel_monotonic(models.session_funnel),
    }


def run_data_contracts(spark: SparkSession, location: str, as_of: dt.date = AS_OF,
                       run_ts: dt.datetime = FUTURE_ORDERS_RUN_TS) -> DataFrame:
    """Every declared check over landed tables, staged models and marts: failures and status per check.

    The models are written once to a scratch run folder and checked there, so
    each check scans a stored table instead of recomputing its model.
    """
    from shoplake.plans.refresh import build_and_audit
    from shoplake.session import fresh_work_dir

    rows = build_and_audit(spark, location, fresh_work_dir(spark, "contracts"), as_of, run_ts, keep_failures=False)
    return spark.createDataFrame(rows, quality.REPORT_SCHEMA)
