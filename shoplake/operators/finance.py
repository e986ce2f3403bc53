"""Finance marts: daily revenue, margin by category and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio
from shoplake.operators.staging import COMPLETED_STATUSES


def fct_revenue_daily(orders: DataFrame) -> DataFrame:
    """Completed orders by ``(order_date, order_channel)``: counts, money sums, margin share and AOV.

    ``margin_pct`` divides by gross revenue (discounts and shipping included),
    unlike the order fact, which divides by item revenue.
    """
    def m(c: str):
        return F.sum(c).cast("decimal(14,2)")

    daily = orders.where("is_completed").groupBy("order_date", "order_channel").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("customer_order_type") == "new").alias("new_customer_orders"),
        F.count_if(F.col("customer_order_type") == "repeat").alias("repeat_customer_orders"),
        F.sum("items_quantity").cast("bigint").alias("units_sold"),
        m("gross_revenue").alias("gross_revenue"),
        m("items_revenue").alias("net_item_revenue"),
        m("discount_amount").alias("discounts"),
        m("shipping_amount").alias("shipping"),
        m("tax_amount").alias("tax"),
        m("gross_margin").alias("gross_margin"),
    )
    aov = F.round(F.col("gross_revenue").cast("decimal(22,2)") / F.col("orders_count").cast("decimal(20,0)"), 2)
    return daily.select(
        "order_date", "order_channel", "orders_count", "unique_customers", "new_customer_orders",
        "repeat_customer_orders", "units_sold", "gross_revenue", "net_item_revenue", "discounts",
        "shipping", "tax", "gross_margin",
        ratio("gross_margin", "gross_revenue", on_zero=F.lit(0)).alias("margin_pct"),
        aov.cast("decimal(14,2)").alias("average_order_value"),
    )


def fct_margin_by_category(order_items: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Completed lines by ``(order_date, parent_category_name)``; lines of unknown products drop out.

    The product side has one row per product, so it is broadcast after a size
    check: the join then never shuffles lines, and a very popular product does
    not skew any task.
    """
    from shoplake.operators.joins import broadcast_if_small

    prods = broadcast_if_small(product_categories.select("product_id", "parent_category_name"))
    lines = order_items.where("is_completed").join(prods, "product_id", "inner")
    agg = lines.groupBy("order_date", "parent_category_name").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("line_revenue").alias("revenue"),
        F.sum("line_cost").alias("cost"),
        F.sum("line_margin").alias("margin"),
    )
    return agg.withColumn("margin_pct", ratio("margin", "revenue", on_zero=F.lit(0)))


def fct_payments_summary(payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Payments by ``(payment_date, payment_method)``; a payment without ``paid_at`` is dated ``as_of``."""
    zero = F.lit(0).cast("decimal(22,2)")
    day = F.coalesce(F.to_date("paid_at"), F.lit(as_of))
    agg = payments.groupBy(day.alias("payment_date"), "payment_method").agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.count_if("is_captured").alias("captured_count"),
        F.count_if("is_failed").alias("failed_count"),
        F.count_if("is_refunded").alias("refunded_count"),
        F.sum(F.when(F.col("is_captured"), F.col("amount")).otherwise(zero)).alias("captured_amount"),
        F.sum(F.when(F.col("is_refunded"), F.col("amount")).otherwise(zero)).alias("refunded_amount"),
    )
    rate = ratio(F.col("captured_count"), F.col("attempt_count"))
    return agg.select(
        "payment_date", "payment_method", "attempt_count", "captured_count", "failed_count", "refunded_count",
        F.col("captured_amount").cast("decimal(22,2)").alias("captured_amount"),
        F.col("refunded_amount").cast("decimal(22,2)").alias("refunded_amount"),
        rate.alias("capture_rate"),
    )


def rate_validity(rates: DataFrame) -> DataFrame:
    """Each currency's USD rate with the interval it is in force: from its date to the code's next rate date.

    Codes are matched as given. A (code, date) with two different rates is
    ambiguous: its rate is NULL, so orders of that interval stay unconverted.
    The lookup holds one row per currency and month, a small table.
    """
    valid = rates.where(F.col("currency_code").isNotNull() & F.col("rate").isNotNull() & F.col("rate_date").isNotNull())
    per_day = valid.groupBy("currency_code", "rate_date").agg(
        F.min("rate").alias("lo"), F.max("rate").alias("hi"))
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    return per_day.select(
        "currency_code",
        F.col("rate_date").alias("valid_from"),
        F.lead("rate_date").over(w).alias("valid_to"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("rate"),
    )


def revenue_daily_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed orders by ``(order_date, order_channel)`` with revenue converted to USD.

    Each order takes the rate of its currency in force on its date (the latest
    rate dated on or before it). Orders without an unambiguous rate are counted
    in ``unconverted_orders`` and left out of ``gross_revenue_usd``.
    """
    from shoplake.operators.joins import broadcast_if_small

    lookup = broadcast_if_small(rate_validity(rates))
    done = orders.where("is_completed").select("order_id", "order_date", "order_channel", "currency",
                                               "gross_revenue")
    cond = ((done["currency"] == lookup["currency_code"]) & (lookup["valid_from"] <= done["order_date"])
            & (lookup["valid_to"].isNull() | (done["order_date"] < lookup["valid_to"])))
    joined = done.join(lookup, cond, "left")
    usd = F.round(F.col("gross_revenue") * F.col("rate"), 2)
    return joined.groupBy("order_date", "order_channel").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_if(F.col("rate").isNull()).alias("unconverted_orders"),
        F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(22,2)").alias("gross_revenue_usd"),
    )


def unmatched_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed orders whose captured payments do not add up to the order's amount, with both amounts."""
    paid = payments.where("is_captured").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    both = orders.where("is_completed").join(paid, "order_id", "left")
    captured = F.coalesce("paid", F.lit(0)).cast("decimal(22,2)")
    return both.select("order_id", "customer_id", "order_date", "currency", "gross_amount",
                       captured.alias("captured_amount")).where("captured_amount <> gross_amount")


def monthly_books(orders: DataFrame, items: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue, margin, payments and the amount still owed by month and order currency.

    Orders count in the month they were placed, payments in the month they were paid (that of ``as_of`` without
    ``paid_at``). Payments of unknown orders have the currency 'unknown'. Only the monthly sums are accumulated,
    so the running total sorts a few rows per currency.
    """
    def month(day):
        return F.trunc(day, "month").alias("month")

    margin = items.groupBy("order_id").agg(F.sum("line_margin").alias("margin"))
    zero = F.lit(0).cast("decimal(22,2)")
    sold = orders.where("is_completed").join(margin, "order_id", "left").select(
        month(F.col("order_date")), "currency", F.lit(1).alias("orders"), F.col("gross_amount").alias("revenue"),
        "margin", zero.alias("captured"), zero.alias("refunded"))
    moved = payments.where("is_captured OR is_refunded").join(orders.select("order_id", "currency"), "order_id", "left")
    paid = moved.select(
        month(F.coalesce(F.to_date("paid_at"), F.lit(as_of))), F.coalesce("currency", F.lit("unknown")).alias("currency"),
        F.lit(0).alias("orders"), zero.alias("revenue"), zero.alias("margin"),
        F.when(F.col("is_captured"), F.col("amount")).alias("captured"),
        F.when(F.col("is_refunded"), F.col("amount")).alias("refunded"))

    def total(c: str):
        return F.coalesce(F.sum(c), zero).cast("decimal(22,2)")

    books = sold.unionByName(paid).groupBy("month", "currency").agg(
        F.sum("orders").alias("completed_orders"), total("revenue").alias("revenue"), total("margin").alias("gross_margin"),
        total("captured").alias("captured_amount"), total("refunded").alias("refunded_amount"))
    so_far = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owed = F.sum(F.col("revenue") - F.col("captured_amount")).over(so_far)
    return books.withColumn("receivable_end", owed.cast("decimal(22,2)"))


def revenue_restatement(landed_orders: DataFrame, report_hour: int = 7) -> DataFrame:
    """Each day's completed revenue as first reported, at ``report_hour`` of the next day, and as known now.

    A landed version of an order speaks for a report if it is the newest that had landed by then. Each version
    knows when the next one landed, so one pass over the versions serves both reports.
    """
    w = Window.partitionBy("order_id").orderBy("_ingested_at")
    versions = landed_orders.select(
        "order_id", "_ingested_at", F.to_date("order_ts").alias("order_date"), "grand_total",
        F.lower("status").isin(COMPLETED_STATUSES).alias("completed"), F.lead("_ingested_at").over(w).alias("next"))
    # Of copies, which landed at the same time, the last one stays.
    versions = versions.where("completed AND (next IS NULL OR next > _ingested_at)")
    reported_at = F.col("order_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(report_hour))
    first = (F.col("_ingested_at") <= reported_at) & (F.col("next").isNull() | (F.col("next") > reported_at))
    rows = versions.select("order_date", "grand_total", first.alias("first"), F.col("next").isNull().alias("current"))

    def revenue(flag: str):
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("grand_total"))), F.lit(0)).cast("decimal(22,2)")

    days = rows.where("first OR current").groupBy("order_date").agg(
        F.count_if("first").alias("first_orders"), revenue("first").alias("first_revenue"),
        F.count_if("current").alias("current_orders"), revenue("current").alias("current_revenue"))
    return days.withColumn("restated_amount",
                           (F.col("current_revenue") - F.col("first_revenue")).cast("decimal(22,2)"))
