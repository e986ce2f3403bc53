"""Orders against their delivery promise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import days_between, wall_clock


def sla_breaches(orders: DataFrame, shipments: DataFrame, as_of: dt.datetime, promise_days: int = 10) -> DataFrame:
    """Completed orders due before ``as_of`` that were not, or not in time, delivered with all their parcels.

    ``days_late`` runs from the due time to the last delivery, or to ``as_of`` while parcels are missing.
    """
    parcels = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("parcels"), F.count("delivered_at").alias("arrived"), F.max("delivered_at").alias("last"))
    due = F.col("order_ts") + F.make_dt_interval(F.lit(promise_days))
    late = orders.where("is_completed").withColumn("due_ts", due).where(F.col("due_ts") < wall_clock(as_of))
    late = late.join(parcels, "order_id", "left").withColumn(
        "delivered_at", F.when(F.col("parcels") == F.col("arrived"), F.col("last")))
    until = F.coalesce("delivered_at", wall_clock(as_of))
    breach = (F.when(F.col("parcels").isNull(), "not_shipped").when(F.col("delivered_at").isNull(), "not_delivered")
              .otherwise("late"))
    return late.where("delivered_at IS NULL OR delivered_at > due_ts").select(
        "order_id", "customer_id", "order_ts", "due_ts", F.coalesce("parcels", F.lit(0)).cast("bigint").alias("parcels"),
        "delivered_at", breach.alias("breach"),
        days_between("due_ts", until).alias("days_late"))
