"""The warehouse's model graph over one folder of landed tables.

``ShopModels`` builds each model once per instance as a lazy DataFrame; models
share their upstream DataFrames, and nothing is computed until an action. Within
one query Spark reuses identical shuffles, so a model used twice is not shuffled
twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import core, enrich, finance, marketing, staging
from shoplake.operators.joins import HOT_KEY_ROWS
from shoplake.plans.params import AS_OF
from shoplake.sources.raw import read_raw


class ShopModels:
    """Staged models, intermediate models and marts of one set of landed tables.

    Either ``location`` (a folder of ``<table>.parquet``) or ``tables`` (a mapping
    of table name to DataFrame) supplies the landed tables; ``tables`` come first
    where both do. ``versioned=False`` says that they hold one row per key.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 tables: Mapping[str, DataFrame] | None = None, as_of: dt.date = AS_OF,
                 hot_key_rows: int | None = None, versioned: bool = True):
        if location is None and tables is None:
            raise ValueError("give a location or tables")
        self.spark = spark
        self.location = location
        self.tables = dict(tables or {})
        self.as_of = as_of
        self.versioned = versioned
        self.hot_key_rows = hot_key_rows if hot_key_rows is not None else HOT_KEY_ROWS
        self._rfm: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> None:
        """Serve model ``name`` from ``df`` (for example a stored copy) instead of building it."""
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise KeyError(f"unknown model {name!r}")
        self.__dict__[name] = df

    def raw(self, table: str) -> DataFrame:
        if table in self.tables:
            return self.tables[table]
        if self.location is None:
            raise KeyError(f"no landed table {table!r} in this model graph")
        return read_raw(self.spark, self.location, table)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("customers"), self.versioned)

    @cached_property
    def stg_categories(self) -> DataFrame:
        return staging.stg_categories(self.raw("categories"), self.versioned)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("products"), self.versioned)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("shop_orders"), self.versioned)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw("order_items"), self.versioned)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw("payments"), self.versioned)

    @cached_property
    def stg_shipments(self) -> DataFrame:
        return staging.stg_shipments(self.raw("shipments"), self.versioned)

    @cached_property
    def stg_web_sessions(self) -> DataFrame:
        return staging.stg_web_sessions(self.raw("web_sessions"), self.versioned)

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return staging.stg_web_events(self.raw("web_events"), self.versioned)

    # intermediate
    @cached_property
    def orders_enriched(self) -> DataFrame:
        return enrich.orders_enriched(self.stg_orders, self.stg_order_items, self.stg_payments, self.stg_shipments)

    @cached_property
    def customer_first_order(self) -> DataFrame:
        return enrich.customer_first_order(self.stg_orders)

    @cached_property
    def session_funnel(self) -> DataFrame:
        return enrich.session_funnel(self.stg_web_sessions, self.stg_web_events)

    # core marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return core.dim_customers(self.stg_customers, self.orders_enriched, self.as_of)

    @cached_property
    def product_categories(self) -> DataFrame:
        return core.product_categories(self.stg_products, self.stg_categories)

    @cached_property
    def dim_products(self) -> DataFrame:
        return core.dim_products(self.stg_products, self.stg_categories, self.stg_order_items, self.stg_orders,
                                 self.as_of)

    @cached_property
    def hot_customers(self) -> list:
        """Customers with more orders than one task should join alone (usually none)."""
        from shoplake.operators.joins import hot_keys

        return hot_keys(core.orders_per_customer(self.stg_orders), "customer_id", threshold=self.hot_key_rows)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return core.fct_orders(self.orders_enriched, self.customer_first_order, self.hot_customers)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return core.fct_order_items(self.stg_order_items, self.stg_orders)

    # finance marts
    @cached_property
    def fct_revenue_daily(self) -> DataFrame:
        return finance.fct_revenue_daily(self.fct_orders)

    @cached_property
    def fct_margin_by_category(self) -> DataFrame:
        return finance.fct_margin_by_category(self.fct_order_items, self.product_categories)

    @cached_property
    def fct_payments_summary(self) -> DataFrame:
        return finance.fct_payments_summary(self.stg_payments, self.as_of)

    # marketing marts
    @cached_property
    def fct_customer_cohorts(self) -> DataFrame:
        return marketing.fct_customer_cohorts(self.fct_orders, self.customer_first_order, self.hot_customers)

    def dim_customers_rfm(self, scoring: str = "best_is_1") -> DataFrame:
        """RFM scores; computing them runs jobs (range partitioning and checkpoints)."""
        if scoring not in self._rfm:
            self._rfm[scoring] = marketing.dim_customers_rfm(self.dim_customers, self.as_of, scoring)
        return self._rfm[scoring]

    @cached_property
    def fct_funnel_daily(self) -> DataFrame:
        return marketing.fct_funnel_daily(self.session_funnel)

    @cached_property
    def fct_channel_attribution(self) -> DataFrame:
        return marketing.fct_channel_attribution(self.stg_web_events, self.stg_web_sessions, self.fct_orders)
