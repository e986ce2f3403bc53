"""Core dimensions and facts: customers, products, orders, order lines and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio, wall_clock


def _midnight_days_before(as_of: dt.date, days: int) -> F.Column:
    return wall_clock(dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time()))


def customer_order_rollup(enriched: DataFrame) -> DataFrame:
    """Per customer: lifetime totals over completed orders and refunded revenue, in one aggregation."""
    done = F.col("is_completed")
    return enriched.groupBy("customer_id").agg(
        F.count_if(done).alias("lifetime_orders"),
        F.sum(F.when(done, F.col("gross_amount"))).alias("lifetime_revenue"),
        F.sum(F.when(done, F.col("items_margin"))).alias("lifetime_margin"),
        F.max(F.when(done, F.col("order_ts"))).alias("last_order_ts"),
        F.min(F.when(done, F.col("order_ts"))).alias("first_order_ts"),
        F.sum(F.when(F.col("is_refunded"), F.col("gross_amount"))).alias("lifetime_refunded"),
    )


def dim_customers(customers: DataFrame, enriched: DataFrame, as_of: dt.date,
                  active_days: int = 30, at_risk_days: int = 90) -> DataFrame:
    """Every staged customer with lifetime totals and an activity segment as of ``as_of``.

    The first completed order comes from the same rollup as the totals, so the
    customer side is joined once. Orders of unknown customers find no customer.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    rolled = customer_order_rollup(enriched)
    joined = customers.join(rolled, "customer_id", "left")
    first_date = F.to_date("first_order_ts")
    last = F.col("last_order_ts")
    orders = F.coalesce("lifetime_orders", F.lit(0)).cast("bigint")
    segment = (
        F.when(orders == 0, "never_purchased")
        .when(last >= _midnight_days_before(as_of, active_days), "active")
        .when(last >= _midnight_days_before(as_of, at_risk_days), "at_risk")
        .otherwise("churned")
    )
    return joined.select(
        "customer_id", "email",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "country_code", "city", "acquisition_channel", "signup_date",
        first_date.alias("first_order_date"),
        F.trunc(first_date, "month").alias("cohort_month"),
        orders.alias("lifetime_orders"),
        F.coalesce("lifetime_revenue", zero).cast("decimal(22,2)").alias("lifetime_revenue"),
        F.coalesce("lifetime_margin", zero).cast("decimal(22,2)").alias("lifetime_margin"),
        F.coalesce("lifetime_refunded", zero).cast("decimal(22,2)").alias("lifetime_refunded"),
        last.alias("last_order_ts"),
        segment.alias("customer_segment"),
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name and parent category name.

    The parent is the direct parent, or the category itself when it has no
    parent or an unknown one; both names are NULL for an unknown category.
    The category tree is a small dimension and is broadcast once its size is checked.
    """
    from shoplake.operators.joins import is_small

    small = is_small(categories)
    cats = categories.select("category_id", "category_name", "parent_category_id")
    parents = categories.select(
        F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("parent_name"))
    if small:
        cats, parents = F.broadcast(cats), F.broadcast(parents)
    with_cat = products.join(cats, "category_id", "left").join(parents, "parent_category_id", "left")
    parent_name = F.when(F.col("category_name").isNotNull(), F.coalesce("parent_name", "category_name"))
    return with_cat.withColumn("parent_category_name", parent_name).drop("parent_name", "parent_category_id")


def product_sales_rollup(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product: units, revenue, margin and last sale over lines of completed orders."""
    done = orders.where("is_completed").select("order_id", "order_ts")
    lines = items.select("order_id", "product_id", "quantity", "line_revenue", "line_margin")
    return lines.join(done, "order_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold_lifetime"),
        F.sum("line_revenue").alias("revenue_lifetime"),
        F.sum("line_margin").alias("margin_lifetime"),
        F.max("order_ts").alias("last_sold_at"),
    )


def dim_products(products: DataFrame, categories: DataFrame, items: DataFrame, orders: DataFrame,
                 as_of: dt.date, fast_days: int = 30, slow_days: int = 180) -> DataFrame:
    """Every staged product with category names, lifetime sales and a velocity label as of ``as_of``."""
    zero = F.lit(0).cast("decimal(22,2)")
    base = product_categories(products, categories)
    joined = base.join(product_sales_rollup(items, orders), "product_id", "left")
    last = F.col("last_sold_at")
    velocity = (
        F.when(last.isNull(), "never_sold")
        .when(last >= _midnight_days_before(as_of, fast_days), "fast_mover")
        .when(last >= _midnight_days_before(as_of, slow_days), "slow_mover")
        .otherwise("dead_inventory")
    )
    return joined.select(
        "product_id", "sku", "product_name", "category_name", "parent_category_name",
        "unit_price", "unit_cost", "margin_pct", "is_active",
        F.coalesce("units_sold_lifetime", F.lit(0)).cast("bigint").alias("units_sold_lifetime"),
        F.coalesce("revenue_lifetime", zero).cast("decimal(22,2)").alias("revenue_lifetime"),
        F.coalesce("margin_lifetime", zero).cast("decimal(22,2)").alias("margin_lifetime"),
        last.alias("last_sold_at"),
        velocity.alias("product_velocity"),
    )


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Row count of each customer_id among the orders (a partial aggregation, one row per customer)."""
    return orders.groupBy("customer_id").count()


def fct_orders(enriched: DataFrame, first_order: DataFrame, hot: list | None = None) -> DataFrame:
    """Order fact of every status with margin share and new/repeat order type.

    An order is ``new`` when its date is the customer's first completed order
    date (whatever its own status), else ``repeat``. The join is on customer_id,
    where one account can hold a large share of orders: the customers in ``hot``
    (see ``joins.hot_keys``) are joined by broadcast, the rest by a shuffled join.
    """
    from shoplake.operators.joins import join_splitting_hot_keys

    firsts = first_order.select("customer_id", "first_order_date")
    joined = join_splitting_hot_keys(enriched, firsts, "customer_id", "left", hot or [])
    order_type = F.when(F.col("order_date") == F.col("first_order_date"), "new").otherwise("repeat")
    return joined.select(
        "order_id", "customer_id", "order_ts", "order_date", "order_status", "order_channel", "currency",
        "primary_payment_method", "subtotal_amount", "shipping_amount", "tax_amount", "discount_amount",
        F.col("gross_amount").alias("gross_revenue"),
        "items_quantity", "items_count", "items_revenue", "items_cost",
        F.col("items_margin").alias("gross_margin"),
        ratio("items_margin", "items_revenue", on_zero=F.lit(0)).alias("margin_pct"),
        order_type.alias("customer_order_type"),
        "is_completed", "is_cancelled", "is_refunded", "shipped_at", "delivered_at", "transit_days",
    )


def fct_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of known orders with the order's customer, date, status, channel and flags."""
    order_cols = orders.select("order_id", "customer_id", "order_date", "order_status", "order_channel",
                               "is_completed", "is_refunded")
    return items.join(order_cols, "order_id", "inner").select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "unit_cost",
        "line_revenue", "line_cost", "line_margin", "customer_id", "order_date", "order_status",
        "order_channel", "is_completed", "is_refunded",
    )


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_day`` per day from ``start`` up to, not including, ``end``."""
    n = max((end - start).days, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar attributes of each day in ``[start, end)``; weeks start on Sunday = 0."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        d,
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.trunc(d, "year").alias("year_start_date"),
    )
