"""Marketing marts: cohorts, RFM scores, the daily funnel and channel attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import ratio
from shoplake.operators.quantiles import add_tile


def fct_customer_cohorts(orders: DataFrame, first_order: DataFrame, hot: list | None = None) -> DataFrame:
    """Completed orders by first-order month and calendar months since the first order.

    Customers in ``hot`` (accounts with very many orders) join their first
    order by broadcast; the rest by a shuffled join.
    """
    from shoplake.operators.joins import join_splitting_hot_keys

    firsts = first_order.select("customer_id", "first_order_date")
    joined = join_splitting_hot_keys(orders.where("is_completed"), firsts, "customer_id", "inner", hot or [])
    offset = (
        (F.year("order_date") - F.year("first_order_date")) * 12
        + (F.month("order_date") - F.month("first_order_date"))
    )
    return joined.groupBy(
        F.trunc("first_order_date", "month").alias("cohort_month"),
        offset.cast("int").alias("months_since_first_order"),
    ).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("gross_revenue").cast("decimal(22,2)").alias("cohort_revenue"),
    )


RFM_SCORINGS = ("best_is_1", "best_is_5")


def dim_customers_rfm(dim_customers: DataFrame, as_of: dt.date, scoring: str = "best_is_1") -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment per purchasing customer.

    ``scoring='best_is_1'`` (the warehouse's published scores) sorts recency
    ascending and frequency and monetary descending before tiling, so tile 1
    holds the most recent, most frequent and highest-spending customers and
    'Champions' (all scores >= 4) are the least engaged. ``scoring='best_is_5'``
    reverses the three sorts so that 5 is best.
    Ties are broken by customer_id ascending in both.
    """
    if scoring not in RFM_SCORINGS:
        raise ValueError(f"scoring must be one of {RFM_SCORINGS}")
    base = dim_customers.where(F.col("lifetime_orders") > 0).select(
        "customer_id",
        F.datediff(F.lit(as_of), F.to_date("last_order_ts")).cast("int").alias("recency_days"),
        F.col("lifetime_orders").alias("frequency"),
        F.col("lifetime_revenue").alias("monetary"),
    )
    best_first = scoring == "best_is_1"
    cid = F.col("customer_id").asc()
    rec = F.col("recency_days").asc() if best_first else F.col("recency_days").desc()
    freq = F.col("frequency").desc() if best_first else F.col("frequency").asc()
    mon = F.col("monetary").desc() if best_first else F.col("monetary").asc()
    from shoplake.operators.quantiles import SINGLE_TASK_MAX_ROWS

    small = base.count() <= SINGLE_TASK_MAX_ROWS
    scored = add_tile(base, [rec, cid], 5, "r_score", small=small)
    scored = add_tile(scored, [freq, cid], 5, "f_score", small=small)
    scored = add_tile(scored, [mon, cid], 5, "m_score", small=small)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f >= 3), "Loyal")
        .when(r >= 4, "Recent")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (m >= 4), "Cannot Lose Them")
        .when(r <= 2, "Hibernating")
        .otherwise("Needs Attention")
    )
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        (r * 100 + f * 10 + m).cast("int").alias("rfm_score"),
        segment.alias("rfm_segment"),
    )


def fct_funnel_daily(funnel: DataFrame) -> DataFrame:
    """Sessions reaching each stage by ``(session_date, utm_source, device)`` and stage-to-stage rates.

    Rates are NULL on a zero denominator and can exceed 1, since flags record
    presence rather than order.
    """
    agg = funnel.groupBy("session_date", "utm_source", "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("reached_product_view").alias("product_views"),
        F.count_if("reached_add_to_cart").alias("add_to_carts"),
        F.count_if("reached_checkout").alias("checkouts"),
        F.count_if("reached_purchase").alias("purchases"),
    )
    return agg.select(
        "session_date", "utm_source", "device", "sessions", "product_views", "add_to_carts", "checkouts",
        "purchases",
        ratio("product_views", "sessions").alias("pdp_rate"),
        ratio("add_to_carts", "product_views").alias("atc_rate"),
        ratio("checkouts", "add_to_carts").alias("checkout_rate"),
        ratio("purchases", "checkouts").alias("purchase_rate"),
        ratio("purchases", "sessions").alias("session_to_purchase_rate"),
    )


def order_touch(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per order named by a purchase event: the session of its earliest such event and that session's campaign.

    Earliest is by ``(event_ts, event_id)``. The pick is a ``min`` over a struct,
    an aggregate that combines map-side, so an order named by many events costs
    one row per task before the shuffle.
    """
    purchases = events.where((F.col("event_name") == "purchase") & F.col("order_id").isNotNull())
    touched = purchases.select("order_id", "session_id", "event_ts", "event_id").join(
        sessions.select("session_id", "utm_source", "utm_medium", "utm_campaign"), "session_id", "inner")
    first = touched.groupBy("order_id").agg(
        F.min(F.struct("event_ts", "event_id", "session_id", "utm_source", "utm_medium", "utm_campaign")).alias("t"))
    return first.select("order_id", "t.session_id", "t.utm_source", "t.utm_medium", "t.utm_campaign")


def fct_channel_attribution(events: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders by day and the campaign of the session whose purchase event came first.

    Orders no purchase event names are 'unattributed' in all three campaign columns.
    """
    touch = order_touch(events, sessions)
    done = orders.where("is_completed").select("order_id", "order_date", "customer_id", "gross_revenue",
                                               "gross_margin")
    joined = done.join(touch, "order_id", "left")
    una = F.lit("unattributed")
    return joined.groupBy(
        "order_date",
        F.coalesce("utm_source", una).alias("utm_source"),
        F.coalesce("utm_medium", una).alias("utm_medium"),
        F.coalesce("utm_campaign", una).alias("utm_campaign"),
    ).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("gross_revenue").cast("decimal(22,2)").alias("attributed_revenue"),
        F.sum("gross_margin").cast("decimal(22,2)").alias("attributed_margin"),
    )


CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def sessions_before(orders: DataFrame, sessions: DataFrame, days: int, part_rows: int = 20_000) -> DataFrame:
    """Each order with every session of its customer that started in the ``days`` up to and with the order's time.

    Both sides are cut into periods of that length, so an order meets the sessions of two periods and not of all time.
    Where one customer has very many sessions in a period, they are dealt out in parts of about ``part_rows``, and the
    customer's orders of that period go to each part.
    """
    period = F.floor(F.unix_seconds(F.col("_at").cast("timestamp")) / (days * 86_400))
    sessions = sessions.where("customer_id IS NOT NULL").withColumn("_at", F.col("started_at")).withColumn("_period", period)
    parts = sessions.groupBy("customer_id", "_period").count().where(F.col("count") > part_rows).select(
        "customer_id", "_period", F.ceil(F.col("count") / part_rows).alias("_parts"))
    sessions = sessions.join(parts, ["customer_id", "_period"], "left").withColumn(
        "_part", F.pmod(F.xxhash64("session_id"), F.coalesce("_parts", F.lit(1)))).drop("_at", "_parts")
    orders = orders.withColumn("_at", F.col("order_ts")).withColumn("_period", period).drop("_at")
    orders = orders.withColumn("_period", F.explode(F.array(F.col("_period") - 1, F.col("_period"))))
    orders = orders.join(parts, ["customer_id", "_period"], "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
    in_time = F.col("started_at").between(F.col("order_ts") - F.make_dt_interval(F.lit(days)), F.col("order_ts"))
    return orders.join(sessions, ["customer_id", "_period", "_part"]).where(in_time).drop("_period", "_part")


def journey_attribution(events: DataFrame, sessions: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Completed orders shared equally among all sessions that led to them, by day and campaign.

    These are the customer's sessions of the last ``days`` before the order and the session that bought it, whoever's
    it is. Orders without any are 'unattributed' in all three campaign columns. A missing margin counts as 0.
    """
    done = orders.where("is_completed").select("order_id", "customer_id", "order_ts", "order_date", "gross_revenue",
                                               F.coalesce("gross_margin", F.lit(0)).alias("gross_margin"))
    bought = order_touch(events, sessions).withColumnRenamed("session_id", "_bought_in")
    facts = ["order_id", "order_date", "gross_revenue", "gross_margin"]
    seen = sessions_before(done.join(bought.select("order_id", "_bought_in"), "order_id", "left"),
                           sessions.select("session_id", "customer_id", "started_at", *CAMPAIGN), days)
    touches = seen.where("NOT session_id <=> _bought_in").select(*facts, *CAMPAIGN, F.lit(1).alias("_touch"))
    # One row of its own per order: the session that bought it, or none.
    direct = done.join(bought, "order_id", "left").select(
        *facts, *CAMPAIGN, F.col("_bought_in").isNotNull().cast("int").alias("_touch"))
    una = F.lit("unattributed")
    by_order = touches.unionByName(direct).groupBy(*facts, *CAMPAIGN).agg(F.sum("_touch").alias("_touches"))
    by_order = by_order.withColumn("_all", F.sum("_touches").over(Window.partitionBy("order_id")))
    by_order = by_order.where("_touches > 0 OR _all = 0")
    share = F.when(F.col("_all") > 0, F.col("_touches") / F.col("_all")).otherwise(1.0)
    return by_order.groupBy("order_date", *[F.coalesce(c, una).alias(c) for c in CAMPAIGN]).agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum(F.col("gross_revenue").cast("double") * share).alias("attributed_revenue"),
        F.sum(F.col("gross_margin").cast("double") * share).alias("attributed_margin"))
