"""Attribution over whole journeys and churn risk."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.operators import churn, marketing
from shoplake.plans.models import ShopModels
from shoplake.plans.params import CHURN_CUTOFF
from tests.builders import models, order
from tests.compare import assert_same_rows
from tests.conftest import data_dir

D = dt.datetime


def test_sessions_before_orders_match_brute_force_however_they_are_dealt(spark):
    m = ShopModels(spark, data_dir("sf0.001"))
    orders = m.stg_orders.select("order_id", "customer_id", "order_ts")
    sessions = m.stg_web_sessions.select("session_id", "customer_id", "started_at")
    window = dt.timedelta(days=30)
    by_customer = {}
    for s in sessions.where("customer_id IS NOT NULL").collect():
        by_customer.setdefault(s.customer_id, []).append(s)
    expected = sorted((o.order_id, s.session_id) for o in orders.collect() for s in by_customer.get(o.customer_id, [])
                      if o.order_ts - window <= s.started_at <= o.order_ts)
    for part_rows in (20_000, 2):
        found = marketing.sessions_before(orders, sessions, 30, part_rows).select("order_id", "session_id").collect()
        assert sorted(map(tuple, found)) == expected


def test_shares_by_hand(spark):
    def session(sid, customer, at, source):
        return dict(session_id=sid, customer_id=customer, started_at=at, utm_source=source, utm_medium="m", utm_campaign="c")

    m = models(spark, shop_orders=[order(1, 7, D(2025, 3, 31), total="90.00"), order(2, 8, D(2025, 3, 31), total="10.00"),
                                   order(3, 7, D(2025, 3, 31), status="cancelled")],
               web_sessions=[session("edge", 7, D(2025, 3, 1), "a"), session("old", 7, D(2025, 2, 28, 23, 59), "b"),
                             session("same time", 7, D(2025, 3, 31), "a"), session("bought", 9, D(2025, 4, 2), "x")],
               web_events=[dict(event_id=1, session_id="bought", event_ts=D(2025, 4, 2), event_name="purchase", order_id=1)])
    found = marketing.journey_attribution(m.stg_web_events, m.stg_web_sessions, m.fct_orders).collect()
    assert {(r.utm_source, r.orders_count, round(r.attributed_revenue, 6)) for r in found} == {
        ("a", 1, 60.0), ("x", 1, 30.0), ("unattributed", 1, 10.0)}


def test_churn_risk_ranks_customers_and_ignores_the_future(spark):
    orders = ShopModels(spark, data_dir("sf0.1")).stg_orders
    rows = churn.churn_risk(orders, CHURN_CUTOFF).toPandas()
    assert rows.customer_id.is_unique and rows.churn_probability.between(0, 1).all()
    rank = rows.churn_probability.rank()
    gone, stayed = int(rows.churned.sum()), int((~rows.churned).sum())
    pairs = (rank[rows.churned].sum() - gone * (gone + 1) / 2) / (gone * stayed)
    assert pairs >= 0.6
    past = churn.churn_risk(orders.where(F.col("order_ts") < F.lit(CHURN_CUTOFF)), CHURN_CUTOFF).toPandas()
    both = rows.merge(past, on="customer_id", suffixes=("", "_past"))
    assert len(both) == len(rows) and (both.churn_probability - both.churn_probability_past).abs().max() < 1e-6


def test_churn_risk_without_a_past(spark):
    m = models(spark, shop_orders=[order(1, 7, CHURN_CUTOFF - dt.timedelta(days=1)), order(2, 8, CHURN_CUTOFF)])
    assert_same_rows(churn.churn_risk(m.stg_orders, CHURN_CUTOFF).collect(), [(7, True, 0.5)])
