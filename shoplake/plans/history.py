"""Type-2 history jobs over nightly catalog and customer extracts, and point-in-time lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import history as h
from shoplake.operators.joins import broadcast_if_small
from shoplake.plans.models import ShopModels
from shoplake.plans.params import PRICE_AS_OF_TS
from shoplake.session import fresh_work_dir
from shoplake.sources import store
from shoplake.sources.raw import read_raw

ApplyFn = Callable[[DataFrame, DataFrame, dt.datetime], DataFrame]
RebuildFn = Callable[[DataFrame], DataFrame]


def _apply_products(history: DataFrame, extract: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return h.apply_timestamp_snapshot(history, extract, "product_id", h.PRODUCT_COLUMNS, run_ts)


def _apply_customers(history: DataFrame, extract: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return h.apply_check_snapshot(history, extract, "customer_id", h.CUSTOMER_COLUMNS, h.CUSTOMER_TRACKED, run_ts)


def _products_rebuild(extracts: DataFrame) -> DataFrame:
    return h.rebuild_timestamp_history(extracts, "product_id", h.PRODUCT_COLUMNS)


def _customers_rebuild(extracts: DataFrame) -> DataFrame:
    return h.rebuild_check_history(extracts, "customer_id", h.CUSTOMER_COLUMNS, h.CUSTOMER_TRACKED)


APPLIED_DDL = "extract_date date, version int"


def _log_applied(spark: SparkSession, root: str, applied: dict) -> None:
    log = spark.createDataFrame(sorted(applied.items()), APPLIED_DDL).coalesce(1)
    store.write_next(log, f"{root}/_applied")


def stored_history(spark: SparkSession, root: str) -> str | None:
    """Folder of the current history version at ``root``, if an extract was applied."""
    log = store.read_current(spark, f"{root}/_applied", APPLIED_DDL).orderBy(F.desc("extract_date")).first()
    return store.version_path(f"{root}/history", log.version) if log else None


def apply_extracts(spark: SparkSession, extracts: DataFrame, root: str, history_ddl: str, apply: ApplyFn,
                   rebuild: RebuildFn | None = None) -> DataFrame:
    """Apply each extract (rows sharing an ``extract_date``) to the history at ``root``, oldest first.

    A run's time is its extract date at 00:00. Each applied extract writes a new
    version of the history and then records its date and that version in the log.
    The history is always the version that the log names last, so a run that
    stopped between the two writes is repeated from the state before it, and
    older extracts are never applied after newer ones. Only the list of extract
    dates visits the driver.

    With ``rebuild`` given and nothing applied yet, all extracts are applied in
    one pass (same result, one write) instead of one write per extract.
    """
    log = store.read_current(spark, f"{root}/_applied", APPLIED_DDL).collect()
    applied = {r["extract_date"]: r["version"] for r in log}

    def current() -> DataFrame:
        version = applied[max(applied)] if applied else None
        if version is None:  # nothing applied, or a log without versions
            return store.read_current(spark, f"{root}/history" if applied else f"{root}/none", history_ddl)
        return spark.read.schema(history_ddl).parquet(store.version_path(f"{root}/history", version))

    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    dates = [d for d in dates if d is not None]
    if rebuild is not None and not applied and dates:
        version = store.write_next(rebuild(extracts.where(F.col("extract_date").isNotNull())), f"{root}/history")
        applied = {d: version for d in dates}
        _log_applied(spark, root, applied)
        return current()
    for d in dates:
        if applied and d <= max(applied):
            continue
        nxt = apply(current(), extracts.where(F.col("extract_date") == F.lit(d)), dt.datetime.combine(d, dt.time()))
        version = store.write_next(nxt, f"{root}/history")
        applied[d] = version
        _log_applied(spark, root, applied)
    return current()


def snapshot_products_history(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Product history versioned by the catalog's ``updated_at``, built from every extract at ``location``.

    A new history is built from all extracts in one pass; an existing one at
    ``root`` takes the extracts it has not applied yet, one by one.
    """
    root = root or fresh_work_dir(spark, "product_history")
    return apply_extracts(spark, read_raw(spark, location, "product_snapshots"), root, h.PRODUCT_HISTORY_DDL,
                          _apply_products, _products_rebuild)


def snapshot_customers_history(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Customer history opening a version on any tracked change, built from every extract at ``location``."""
    root = root or fresh_work_dir(spark, "customer_history")
    return apply_extracts(spark, read_raw(spark, location, "customer_snapshots"), root, h.CUSTOMER_HISTORY_DDL,
                          _apply_customers, _customers_rebuild)


def product_price_as_of(spark: SparkSession, location: str, ts: dt.datetime = PRICE_AS_OF_TS) -> DataFrame:
    """Each product's catalog version valid at ``ts``."""
    hist = snapshot_products_history(spark, location)
    return h.as_of(hist, ts).select("product_id", "sku", "product_name", "unit_price", "unit_cost", "valid_from",
                                    "valid_to")


def order_lines_with_historic_price(spark: SparkSession, location: str) -> DataFrame:
    """Each order line with the catalog price valid when its order was placed (NULL when none was)."""
    m = ShopModels(spark, location)
    lines = m.fct_order_items.select("order_item_id", "order_id", "product_id", "unit_price").join(
        m.stg_orders.select("order_id", "order_ts"), "order_id", "inner")
    hist = snapshot_products_history(spark, location).select("product_id", "unit_price", "valid_from", "valid_to")
    # The history holds a few versions per product, and products are a bounded
    # catalog: broadcast it (after a size check) so the popular products'
    # lines are not shuffled into one task.
    hist = broadcast_if_small(hist)
    joined = h.join_as_of(lines, hist, "product_id", "order_ts", prefix="h_")
    return joined.select("order_item_id", "product_id", "order_ts", "unit_price",
                         F.col("h_unit_price").alias("catalog_unit_price"),
                         F.col("h_valid_from").alias("catalog_valid_from"))


def scd2_interval_audit(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of versions of one product or customer whose validity intervals overlap."""
    products = h.overlapping_versions(snapshot_products_history(spark, location), "product_id")
    customers = h.overlapping_versions(snapshot_customers_history(spark, location), "customer_id")
    return products.select(F.lit("products").alias("history"), "*").unionByName(
        customers.select(F.lit("customers").alias("history"), "*"))


def check_scd2_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Products and customers that are landed now but have no open version in their history."""
    products = h.without_open_version(read_raw(spark, location, "products"),
                                      snapshot_products_history(spark, location), "product_id")
    customers = h.without_open_version(read_raw(spark, location, "customers"),
                                       snapshot_customers_history(spark, location), "customer_id")
    return products.select(F.lit("products").alias("history"), "*").unionByName(
        customers.select(F.lit("customers").alias("history"), "*"))
