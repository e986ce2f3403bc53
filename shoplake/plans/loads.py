"""Landing jobs over a folder of delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import fresh_work_dir
from shoplake.sources import load
from shoplake.sources.raw import read_raw
from shoplake.sources.schemas import RAW_DDL

LANDED_TABLES = ["categories", "products", "customers", "shop_orders", "order_items", "payments", "shipments",
                 "web_sessions", "web_events", "currency_rates", "product_snapshots"]


def load_raw_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Land the eleven shop tables below ``target`` and report rows read, quarantined and loaded per table."""
    target = target or fresh_work_dir(spark, "landed")
    return load.load_raw_tables(spark, location, target, LANDED_TABLES)


def load_currency_rates(spark: SparkSession, location: str) -> DataFrame:
    """The currency rate lookup with declared types and invalid rows rejected."""
    return load.load_currency_rates(read_raw(spark, location, "currency_rates"))


def delivery_name(rows: DataFrame) -> str:
    """Name of the delivery that ``rows`` are read from: equal for the same files, new once any is added or replaced."""
    file = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_size", "file_modification_time")]
    files = rows.select(*file).distinct()
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("hash")).first()
    return f"{found.n}-{(found.hash or 0) % (1 << 64):016x}"


def upsert_shop_orders(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge the delivered order rows into the order table at ``target``.

    A delivery is known by its files, so a repeated run stores nothing again, while new or replaced files always count.
    Merging keeps each order's latest landed version, so the same rows in other files change nothing.
    """
    target = target or fresh_work_dir(spark, "orders_upsert")
    rows = read_raw(spark, location, "shop_orders")
    return load.upsert_batches(spark, [(delivery_name(rows), rows)], target, ["order_id"],
                               RAW_DDL["shop_orders"])
