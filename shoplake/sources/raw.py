"""Typed scans of landed tables stored as ``<location>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.schemas import RAW_DDL, raw_schema


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one landed table with its declared schema.

    Columns are pruned and filters pushed into the Parquet scan by the optimizer,
    so callers select only what they use.
    """
    if table not in RAW_DDL:
        raise KeyError(f"unknown table {table!r}")
    return spark.read.schema(raw_schema(table)).parquet(table_path(location, table))
