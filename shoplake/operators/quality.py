"""Data-quality checks. Each check returns its violations; no rows means a pass.

The generic kinds (unique, not null, relationship, accepted values, range) take
any DataFrame. ``DECLARED_CHECKS`` lists every check the warehouse declares on its
landed tables, staged models and marts; ``run_checks`` evaluates them all with
one fused aggregation per model for row rules, one grouping per unique column and
one anti join per relationship, and reports a failure count and status per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from shoplake.functions.columns import wall_clock
from shoplake.operators.joins import BROADCAST_MAX_ROWS

# ---------------------------------------------------------------- generic kinds


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``field_``.

    A left anti join on the key. A key shared by a large share of child rows
    (one account's orders) lands in one shuffle partition of the child side,
    which adaptive execution's skew-join split divides across tasks.
    """
    keys = parent.select(F.col(field_).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per value outside ``values`` (case-sensitive; NULL passes), with its count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences")))


def out_of_range(col: Column, lo=None, hi=None, strictly: bool = False) -> Column:
    """True where ``col`` breaks the bounds; NULL values and missing bounds pass."""
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((col <= F.lit(lo)) if strictly else (col < F.lit(lo)))
    if hi is not None:
        bad = bad | ((col >= F.lit(hi)) if strictly else (col > F.lit(hi)))
    return F.coalesce(bad, F.lit(False))


def check_between(df: DataFrame, col: str, lo=None, hi=None, strictly: bool = False) -> DataFrame:
    """Rows whose ``col`` lies outside ``[lo, hi]`` (or the open interval when ``strictly``)."""
    return df.where(out_of_range(F.col(col), lo, hi, strictly))


# ---------------------------------------------------------------- hand-written checks


def check_freshness(latest: Mapping[str, DataFrame], run_ts: dt.datetime,
                    warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Per table, age in hours of its newest ``_ingested_at`` at ``run_ts`` and a status.

    ``latest`` maps a table name to its landed rows. Each table contributes one
    aggregated row, so the union is as small as the number of tables.
    """
    ts = wall_clock(run_ts)
    rows = [
        df.agg(F.max("_ingested_at").alias("latest_ingested_at")).select(
            F.lit(name).alias("table_name"), "latest_ingested_at")
        for name, df in latest.items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    age = F.timestamp_diff("MICROSECOND", F.col("latest_ingested_at"), ts) / F.lit(3_600_000_000.0)
    status = F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass")
    return out.select("table_name", "latest_ingested_at", age.alias("age_hours"), status.alias("status"))


def check_order_totals(enriched: DataFrame, tolerance: str = "0.02") -> DataFrame:
    """Orders whose subtotal and item revenue differ by more than ``tolerance`` (no lines counting as 0)."""
    diff = F.abs(F.col("subtotal_amount") - F.coalesce("items_revenue", F.lit(0))).cast("decimal(22,2)")
    return enriched.select("order_id", "subtotal_amount", "items_revenue", diff.alias("diff")).where(
        F.col("diff") > F.lit(tolerance).cast("decimal(22,2)"))


def check_no_future_orders(orders: DataFrame, run_ts: dt.datetime, grace: dt.timedelta = dt.timedelta(days=1)
                           ) -> DataFrame:
    """Orders stamped later than ``run_ts + grace``."""
    limit = wall_clock(run_ts + grace)
    return orders.where(F.col("order_ts") > limit).select("order_id", "customer_id", "order_ts")


FUNNEL_FLAG_COLUMNS = ["reached_page_view", "reached_product_view", "reached_add_to_cart",
                       "reached_checkout", "reached_purchase"]


def funnel_gap(prefix: str = "") -> Column:
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return ((c("reached_purchase") & ~c("reached_checkout"))
            | (c("reached_checkout") & ~c("reached_add_to_cart"))
            | (c("reached_add_to_cart") & ~c("reached_product_view")))


def check_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """Sessions that reached a stage without the one before it (page views are not required)."""
    return funnel.where(funnel_gap()).select("session_id", *FUNNEL_FLAG_COLUMNS)


# ---------------------------------------------------------------- declared checks


@dataclass(frozen=True)
class Check:
    """One declared check on a column of a model."""

    model: str
    column: str
    kind: str  # unique | not_null | relationships | accepted_values | between | custom
    to: str | None = None
    field: str | None = None
    values: tuple[str, ...] = ()
    lo: float | None = None
    hi: float | None = None
    strictly: bool = False

    @property
    def name(self) -> str:
        if self.kind == "relationships":
            return f"relationships_{self.model}_{self.column}__{self.to}_{self.field}"
        return f"{self.kind}_{self.model}_{self.column}"


def _key(model, col):
    return [Check(model, col, "unique"), Check(model, col, "not_null")]


ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled", "refunded")
PAYMENT_STATUSES = ("captured", "failed", "refunded")
EVENT_NAMES = ("page_view", "view_product", "add_to_cart", "checkout_start", "purchase")
CUSTOMER_SEGMENTS = ("active", "at_risk", "churned", "never_purchased")
PRODUCT_VELOCITIES = ("fast_mover", "slow_mover", "dead_inventory", "never_sold")
ORDER_TYPES = ("new", "repeat")
RFM_SEGMENTS = ("Champions", "Loyal", "Recent", "At Risk", "Cannot Lose Them", "Hibernating", "Needs Attention")

# Every generic check the warehouse declares, by layer: landed tables (current
# rows), staged models, intermediate models, marts and the rate lookup.
DECLARED_CHECKS: list[Check] = [
    # landed tables
    *_key("customers", "customer_id"), Check("customers", "email", "not_null"),
    Check("customers", "signup_ts", "not_null"),
    *_key("categories", "category_id"), Check("categories", "category_name", "not_null"),
    *_key("products", "product_id"), *_key("products", "sku"), Check("products", "unit_price", "not_null"),
    Check("products", "unit_price", "between", lo=0), Check("products", "unit_cost", "not_null"),
    *_key("shop_orders", "order_id"), Check("shop_orders", "customer_id", "not_null"),
    Check("shop_orders", "customer_id", "relationships", to="customers", field="customer_id"),
    Check("shop_orders", "order_ts", "not_null"), Check("shop_orders", "status", "not_null"),
    Check("shop_orders", "status", "accepted_values", values=ORDER_STATUSES),
    Check("shop_orders", "grand_total", "not_null"), Check("shop_orders", "grand_total", "between", lo=0),
    *_key("order_items", "order_item_id"), Check("order_items", "order_id", "not_null"),
    Check("order_items", "order_id", "relationships", to="shop_orders", field="order_id"),
    Check("order_items", "product_id", "not_null"),
    Check("order_items", "product_id", "relationships", to="products", field="product_id"),
    Check("order_items", "quantity", "not_null"), Check("order_items", "quantity", "between", lo=1),
    *_key("payments", "payment_id"), Check("payments", "order_id", "not_null"),
    Check("payments", "order_id", "relationships", to="shop_orders", field="order_id"),
    Check("payments", "payment_status", "accepted_values", values=PAYMENT_STATUSES),
    *_key("shipments", "shipment_id"), Check("shipments", "order_id", "not_null"),
    Check("shipments", "order_id", "relationships", to="shop_orders", field="order_id"),
    *_key("web_sessions", "session_id"), Check("web_sessions", "started_at", "not_null"),
    *_key("web_events", "event_id"), Check("web_events", "session_id", "not_null"),
    Check("web_events", "session_id", "relationships", to="web_sessions", field="session_id"),
    Check("web_events", "event_name", "accepted_values", values=EVENT_NAMES),
    # staged models
    *_key("stg_customers", "customer_id"), Check("stg_customers", "email", "not_null"),
    Check("stg_customers", "signup_date", "not_null"),
    *_key("stg_products", "product_id"), *_key("stg_products", "sku"),
    Check("stg_products", "unit_price", "not_null"), Check("stg_products", "unit_price", "between", lo=0),
    Check("stg_products", "margin_pct", "between", lo=-1, hi=1),
    *_key("stg_orders", "order_id"), Check("stg_orders", "customer_id", "not_null"),
    Check("stg_orders", "customer_id", "relationships", to="stg_customers", field="customer_id"),
    Check("stg_orders", "gross_amount", "not_null"), Check("stg_orders", "gross_amount", "between", lo=0),
    *_key("stg_order_items", "order_item_id"), Check("stg_order_items", "order_id", "not_null"),
    Check("stg_order_items", "order_id", "relationships", to="stg_orders", field="order_id"),
    Check("stg_order_items", "product_id", "not_null"),
    Check("stg_order_items", "product_id", "relationships", to="stg_products", field="product_id"),
    Check("stg_order_items", "quantity", "between", lo=1),
    *_key("stg_payments", "payment_id"),
    Check("stg_payments", "order_id", "relationships", to="stg_orders", field="order_id"),
    *_key("stg_shipments", "shipment_id"),
    *_key("stg_web_sessions", "session_id"),
    *_key("stg_web_events", "event_id"),
    Check("stg_web_events", "session_id", "relationships", to="stg_web_sessions", field="session_id"),
    *_key("stg_categories", "category_id"),
    # intermediate models
    *_key("orders_enriched", "order_id"),
    *_key("customer_first_order", "customer_id"), Check("customer_first_order", "first_order_date", "not_null"),
    *_key("session_funnel", "session_id"),
    # core marts
    *_key("dim_dates", "date_day"),
    *_key("dim_customers", "customer_id"), Check("dim_customers", "email", "not_null"),
    Check("dim_customers", "lifetime_revenue", "between", lo=0),
    Check("dim_customers", "customer_segment", "accepted_values", values=CUSTOMER_SEGMENTS),
    *_key("dim_products", "product_id"), *_key("dim_products", "sku"),
    Check("dim_products", "product_velocity", "accepted_values", values=PRODUCT_VELOCITIES),
    *_key("fct_orders", "order_id"), Check("fct_orders", "customer_id", "not_null"),
    Check("fct_orders", "customer_id", "relationships", to="dim_customers", field="customer_id"),
    Check("fct_orders", "gross_revenue", "not_null"), Check("fct_orders", "gross_revenue", "between", lo=0),
    Check("fct_orders", "customer_order_type", "accepted_values", values=ORDER_TYPES),
    *_key("fct_order_items", "order_item_id"),
    Check("fct_order_items", "order_id", "relationships", to="fct_orders", field="order_id"),
    Check("fct_order_items", "product_id", "relationships", to="dim_products", field="product_id"),
    # finance marts
    Check("fct_revenue_daily", "order_date", "not_null"), Check("fct_revenue_daily", "gross_revenue", "not_null"),
    Check("fct_revenue_daily", "gross_revenue", "between", lo=0),
    Check("fct_revenue_daily", "margin_pct", "between", lo=-1, hi=1),
    Check("fct_margin_by_category", "order_date", "not_null"),
    Check("fct_margin_by_category", "parent_category_name", "not_null"),
    Check("fct_payments_summary", "payment_date", "not_null"),
    Check("fct_payments_summary", "capture_rate", "between", lo=0, hi=1),
    # marketing marts
    Check("fct_customer_cohorts", "cohort_month", "not_null"),
    Check("fct_customer_cohorts", "months_since_first_order", "not_null"),
    Check("fct_customer_cohorts", "months_since_first_order", "between", lo=0),
    *_key("dim_customers_rfm", "customer_id"), Check("dim_customers_rfm", "r_score", "between", lo=1, hi=5),
    Check("dim_customers_rfm", "rfm_segment", "accepted_values", values=RFM_SEGMENTS),
    Check("fct_funnel_daily", "session_date", "not_null"), Check("fct_funnel_daily", "sessions", "between", lo=0),
    Check("fct_channel_attribution", "order_date", "not_null"),
    Check("fct_channel_attribution", "attributed_revenue", "not_null"),
    # rate lookup
    Check("currency_rates", "currency_code", "not_null"), Check("currency_rates", "rate", "not_null"),
    Check("currency_rates", "rate", "between", lo=0),
]

REPORT_SCHEMA = "check_name string, model string, column_name string, kind string, failures bigint, status string"


def _row_rule(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "between":
        return out_of_range(c, check.lo, check.hi, check.strictly)
    raise ValueError(check.kind)


def _model_check_frames(model: str, df: DataFrame, model_checks: Sequence[Check],
                        models: Mapping[str, DataFrame]) -> list[tuple[list[Check], DataFrame]]:
    """The few DataFrames that evaluate all checks of one model, each with the checks it answers.

    Row rules (not null, ranges), accepted values and uniqueness of every
    column are answered by one aggregation over the model, and each
    relationship by one anti join. A unique check fails by the number of
    surplus rows (non-NULL rows beyond the first of each value).
    """
    frames: list[tuple[list[Check], DataFrame]] = []
    fused = [ch for ch in model_checks if ch.kind in ("not_null", "between", "accepted_values", "unique")]
    if fused:
        aggs = []
        for i, ch in enumerate(fused):
            c = F.col(ch.column)
            if ch.kind == "accepted_values":
                aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(ch.values)), c)).alias(f"c{i}"))
            elif ch.kind == "unique":
                aggs.append((F.count(c) - F.count_distinct(c)).alias(f"c{i}"))
            else:
                aggs.append(F.count_if(_row_rule(ch)).alias(f"c{i}"))
        frames.append((fused, df.agg(*aggs)))
    for ch in model_checks:
        if ch.kind == "relationships" and ch.to in models:
            missing = check_relationships(df.select(ch.column), ch.column, models[ch.to], ch.field)
            frames.append(([ch], missing.agg(F.count(F.lit(1)).alias("c0"))))
    return frames


def evaluate_checks(models: Mapping[str, DataFrame], custom: Mapping[str, DataFrame] | None = None,
                    checks: Sequence[Check] = DECLARED_CHECKS, parallelism: int = 16) -> list[tuple]:
    """Evaluate ``checks`` over ``models``; one report tuple per check.

    Each model's checks are one aggregation plus one anti join per
    relationship; each returns a single row, so only counts reach the driver.
    These queries are independent and run as concurrent jobs: most of a small
    job's time is scheduling latency, which concurrency hides. Checks on models
    absent from ``models`` are skipped. ``custom`` maps a hand-written check's
    name to its DataFrame of violations.
    """
    from concurrent.futures import ThreadPoolExecutor

    by_model: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.model in models:
            by_model.setdefault(ch.model, []).append(ch)
    work: list[tuple[list[Check], DataFrame]] = []
    for model, model_checks in by_model.items():
        work.extend(_model_check_frames(model, models[model], model_checks, models))
    for name, violations in (custom or {}).items():
        work.append(([Check(name, "", "custom")], violations.agg(F.count(F.lit(1)).alias("c0"))))

    def run(item: tuple[list[Check], DataFrame]) -> list[tuple]:
        answered, frame = item
        row = frame.first()
        out = []
        for j, ch in enumerate(answered):
            n = int(row[f"c{j}"] or 0)
            name = ch.model if ch.kind == "custom" else ch.name
            out.append((name, ch.model, ch.column, ch.kind, n, "pass" if n == 0 else "fail"))
        return out

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, work))
    order = {c.name: i for i, c in enumerate(checks)}
    rows = [r for chunk in results for r in chunk]
    return sorted(rows, key=lambda r: (order.get(r[0], len(order)), r[0]))


def failing_rows(check: Check, models: Mapping[str, DataFrame], failures: int | None = None) -> DataFrame:
    """The rows of the check's model that break it; for ``unique``, every row whose value repeats.

    ``failures`` is their number, if it is known. Where few rows lack their parent, only the references are shuffled to
    find the missing ones, and the rows are picked where they are.
    """
    df, c = models[check.model], F.col(check.column)
    if check.kind == "relationships":
        if failures is not None and failures <= BROADCAST_MAX_ROWS:
            lost = check_relationships(df.select(check.column), check.column, models[check.to], check.field)
            lost = lost.distinct().withColumnRenamed(check.column, "_lost")
            return df.join(F.broadcast(lost), c == F.col("_lost"), "left_semi")
        return check_relationships(df, check.column, models[check.to], check.field)
    if check.kind == "accepted_values":
        return df.where(c.isNotNull() & ~c.isin(list(check.values)))
    if check.kind == "unique":
        return df.join(check_unique(df, check.column).select(check.column), check.column, "left_semi")
    return df.where(_row_rule(check))


def run_checks(spark: SparkSession, models: Mapping[str, DataFrame], custom: Mapping[str, DataFrame] | None = None,
               checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate ``checks`` over ``models`` and return one report row per check.

    ``failures`` counts failing rows (for ``unique``, rows beyond the first of
    each value), or for ``accepted_values`` the failing distinct values;
    ``status`` is 'pass' at 0 failures, else 'fail'.
    """
    return spark.createDataFrame(evaluate_checks(models, custom, checks), REPORT_SCHEMA)
