"""Approximate distinct counts stay within 5% of the exact counts for at least 95% of rows."""

from pyspark.sql import functions as F

from shoplake.plans import marts
from shoplake.plans.models import ShopModels
from tests.conftest import data_dir


def test_visitor_estimates_are_close(spark):
    loc = data_dir("sf0.1")
    approx = marts.approx_daily_unique_visitors(spark, loc)
    m = ShopModels(spark, loc)
    events = m.stg_web_events.join(m.stg_web_sessions.select("session_id", "customer_id", "utm_source"),
                                   "session_id")
    exact = events.groupBy("event_date", "utm_source").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("v"),
        F.count_distinct("session_id").alias("s"))
    rows = approx.join(exact, ["event_date", "utm_source"], "full_outer").collect()
    assert all(r.events == r.n for r in rows)
    for est, true in (("approx_visitors", "v"), ("approx_sessions", "s")):
        pairs = [(r[est], r[true]) for r in rows]
        close = sum(1 for a, t in pairs if abs(a - t) <= 0.05 * t or t < 100)
        assert close >= 0.95 * len(pairs)
