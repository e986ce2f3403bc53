"""Hand-built cases for the rules of the models: fan-out, NULL rules, boundaries and ties."""

import datetime as dt
from decimal import Decimal


from shoplake.operators import quality
from tests.builders import customer, item, models, order

D = dt.datetime


def test_children_roll_up_before_join(spark):
    m = models(
        spark,
        shop_orders=[order(1, 1, D(2025, 1, 5), subtotal="30.00", total="30.00"), order(2, 1, D(2025, 1, 6))],
        order_items=[item(10, 1, 5, 1, "10.00", "4.00"), item(11, 1, 5, 2, "10.00", "4.00")],
        payments=[
            dict(payment_id=1, order_id=1, payment_method="CARD", payment_status="captured", amount=Decimal("1"),
                 paid_at=D(2025, 1, 5)),
            dict(payment_id=2, order_id=1, payment_method="paypal", payment_status="Captured",
                 amount=Decimal("1"), paid_at=D(2025, 1, 6)),
            dict(payment_id=3, order_id=1, payment_method="card", payment_status="failed", amount=Decimal("1")),
        ],
        shipments=[dict(shipment_id=1, order_id=1, shipped_at=D(2025, 1, 6), delivered_at=D(2025, 1, 7)),
                   dict(shipment_id=2, order_id=1, shipped_at=D(2025, 1, 7), delivered_at=D(2025, 1, 10))],
    )
    rows = {r.order_id: r for r in m.orders_enriched.collect()}
    o1, o2 = rows[1], rows[2]
    assert (o1.items_count, o1.items_quantity, o1.items_revenue) == (2, 3, Decimal("30.00"))
    assert o1.items_margin == Decimal("18.00")
    assert o1.primary_payment_method == "paypal" and o1.captured_at == D(2025, 1, 6)
    assert (o1.has_capture, o1.has_failed_attempt, o1.has_refund) == (True, True, False)
    assert o1.shipped_at == D(2025, 1, 6) and o1.transit_days == 2.0
    assert o2.items_count is None and o2.has_capture is None and o2.shipped_at is None
    fo = {r.order_id: r for r in m.fct_orders.collect()}
    assert fo[2].margin_pct == Decimal("0") and fo[1].margin_pct == Decimal("0.6000")


def test_new_repeat_and_segments(spark):
    as_of = dt.date(2025, 7, 1)
    m = models(
        spark, as_of=as_of,
        customers=[customer(1, last=None), customer(2), customer(3), customer(4)],
        shop_orders=[
            order(1, 1, D(2025, 6, 1, 0, 0, 0)),                    # completed, first day
            order(2, 1, D(2025, 6, 1, 18), status="cancelled"),      # same day: also new
            order(3, 2, D(2025, 6, 1) - dt.timedelta(seconds=1)),    # one second before the active bound
            order(4, 3, D(2025, 3, 1), status="cancelled"),          # only cancellations
        ],
    )
    types = {r.order_id: r.customer_order_type for r in m.fct_orders.collect()}
    assert types == {1: "new", 2: "new", 3: "new", 4: "repeat"}
    dims = {r.customer_id: r for r in m.dim_customers.collect()}
    assert dims[1].customer_segment == "active" and dims[1].full_name is None
    assert dims[2].customer_segment == "at_risk"
    assert dims[3].customer_segment == "never_purchased" and dims[3].lifetime_revenue == Decimal("0.00")
    assert dims[4].lifetime_orders == 0 and dims[2].full_name == "Ann Lee"


def test_parent_category_is_the_direct_parent(spark):
    m = models(
        spark,
        categories=[dict(category_id=1, category_name="home"), dict(category_id=2, category_name="home kids",
                                                                    parent_id=1),
                    dict(category_id=3, category_name="home kids / toys", parent_id=2),
                    dict(category_id=4, category_name="legacy", parent_id=99)],
        products=[dict(product_id=p, sku=f"S{p}", product_name="x", category_id=c, unit_price=Decimal("1"),
                       unit_cost=Decimal("0.5"), created_at=D(2024, 1, 1), updated_at=D(2024, 1, 1))
                  for p, c in [(1, 3), (2, 4), (3, 77), (4, 1)]],
    )
    got = {r.product_id: (r.category_name, r.parent_category_name) for r in m.dim_products.collect()}
    assert got == {1: ("Home Kids / Toys", "Home Kids"), 2: ("Legacy", "Legacy"), 3: (None, None),
                   4: ("Home", "Home")}
    assert {r.product_id: r.product_velocity for r in m.dim_products.collect()}[1] == "never_sold"


def test_cohort_offsets_count_calendar_months(spark):
    m = models(spark, shop_orders=[order(1, 1, D(2025, 1, 31, 23)), order(2, 1, D(2025, 2, 1, 1)),
                                   order(3, 1, D(2026, 1, 2))])
    got = sorted((r.cohort_month, r.months_since_first_order) for r in m.fct_customer_cohorts.collect())
    assert got == [(dt.date(2025, 1, 1), 0), (dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 1), 12)]


def test_equal_frequency_tiles_in_id_order(spark):
    orders = [order(i, i, D(2025, 6, 1)) for i in range(1, 8)]
    m = models(spark, customers=[customer(i) for i in range(1, 8)], shop_orders=orders)
    rfm = {r.customer_id: r.f_score for r in m.dim_customers_rfm("best_is_1").collect()}
    assert [rfm[i] for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]


def test_rfm_directions(spark):
    # Customer 5 is best on all three measures.
    orders = []
    for c in range(1, 6):
        for k in range(c):
            orders.append(order(c * 10 + k, c, D(2025, 1, 1) + dt.timedelta(days=30 * c), total=f"{c * 10}.00"))
    m = models(spark, customers=[customer(i) for i in range(1, 6)], shop_orders=orders)
    ref = {r.customer_id: r for r in m.dim_customers_rfm("best_is_1").collect()}
    best = {r.customer_id: r for r in m.dim_customers_rfm("best_is_5").collect()}
    assert ref[5].rfm_score == 111 and ref[5].rfm_segment == "Hibernating"
    assert best[5].rfm_score == 555 and best[5].rfm_segment == "Champions"
    assert ref[1].rfm_score == 555 and ref[1].rfm_segment == "Champions"


def test_funnel_session_without_events_and_rates(spark):
    m = models(
        spark,
        web_sessions=[dict(session_id="a", started_at=D(2025, 6, 1)), dict(session_id="b", started_at=D(2025, 6, 1))],
        web_events=[dict(event_id=1, session_id="a", event_ts=D(2025, 6, 1), event_name="Page_View"),
                    dict(event_id=2, session_id="zz", event_ts=D(2025, 6, 1), event_name="purchase")],
    )
    f = {r.session_id: r for r in m.session_funnel.collect()}
    assert f["b"].event_count == 0 and not f["b"].reached_page_view and f["a"].reached_page_view
    day = m.fct_funnel_daily.first()
    assert day.sessions == 2 and day.pdp_rate == Decimal("0") and day.atc_rate is None


def test_attribution_takes_the_earliest_purchase_event(spark):
    m = models(
        spark,
        shop_orders=[order(1, 1, D(2025, 6, 1)), order(2, 1, D(2025, 6, 1))],
        web_sessions=[dict(session_id="s1", started_at=D(2025, 6, 1), utm_source="Google"),
                      dict(session_id="s2", started_at=D(2025, 6, 1), utm_source="email")],
        web_events=[dict(event_id=5, session_id="s2", event_ts=D(2025, 6, 1, 9), event_name="purchase", order_id=1),
                    dict(event_id=9, session_id="s1", event_ts=D(2025, 6, 1, 8), event_name="purchase", order_id=1)],
    )
    got = {(r.utm_source, r.utm_medium): r.orders_count for r in m.fct_channel_attribution.collect()}
    assert got == {("google", "none"): 1, ("unattributed", "unattributed"): 1}


def test_failed_payment_is_dated_as_of(spark):
    m = models(spark, payments=[dict(payment_id=1, order_id=1, payment_method="card", payment_status="failed",
                                     amount=Decimal("5"))])
    row = m.fct_payments_summary.first()
    assert row.payment_date == dt.date(2025, 7, 1) and row.failed_count == 1 and row.capture_rate == Decimal("0")


def test_order_total_and_future_order_bounds(spark):
    m = models(
        spark,
        shop_orders=[order(1, 1, D(2025, 7, 2, 23), subtotal="10.02"), order(2, 1, D(2025, 7, 3, 1),
                                                                                subtotal="10.03")],
        order_items=[item(1, 1, 1, 1, "10.00", "1.00"), item(2, 2, 1, 1, "10.00", "1.00")],
    )
    assert [r.order_id for r in quality.check_order_totals(m.orders_enriched).collect()] == [2]
    future = quality.check_no_future_orders(m.stg_orders, D(2025, 7, 2))
    assert [r.order_id for r in future.collect()] == [2]


def test_latest_version_wins_and_copies_count_once(spark):
    m = models(spark, shop_orders=[order(1, 1, D(2025, 6, 1), status="paid", _ingested_at=D(2025, 6, 1)),
                                   order(1, 1, D(2025, 6, 1), status=" Delivered", _ingested_at=D(2025, 6, 3)),
                                   order(1, 1, D(2025, 6, 1), status=" Delivered", _ingested_at=D(2025, 6, 3))])
    rows = m.stg_orders.collect()
    assert len(rows) == 1 and rows[0].order_status == " delivered" and rows[0].is_completed is False


def test_category_path_with_cycle(spark):
    from shoplake.operators.hierarchy import category_full_path

    cats = spark.createDataFrame(
        [(1, "Root", None), (2, "Mid", 1), (3, "Leaf", 2), (4, "Orphan", 99), (5, "A", 6), (6, "B", 5), (7, "C", 5)],
        "category_id bigint, category_name string, parent_category_id bigint")
    got = {r.category_id: (r.root_category_id, r.depth, r.path) for r in category_full_path(cats).collect()}
    assert got[3] == (1, 2, "Root > Mid > Leaf") and got[4] == (4, 0, "Orphan") and got[1] == (1, 0, "Root")
    assert got[5] == got[6] == got[7] == (None, None, None)


def test_moving_average_counts_rows_not_days(spark):
    from shoplake.operators.reports import revenue_moving_average

    daily = spark.createDataFrame(
        [(dt.date(2025, 6, d), Decimal(v)) for d, v in [(1, "10"), (2, "20"), (5, "30")]],
        "order_date date, gross_revenue decimal(14,2)")
    got = [r.ma7 for r in revenue_moving_average(daily, dt.date(2025, 7, 1)).orderBy("order_date").collect()]
    assert got == [10.0, 15.0, 20.0]


def test_funnel_waterfall_lists_every_stage_when_empty(spark):
    from shoplake.operators.reports import funnel_waterfall

    empty = spark.createDataFrame([], "session_date date, sessions bigint, product_views bigint, add_to_carts "
                                      "bigint, checkouts bigint, purchases bigint")
    got = [(r.stage_order, r.stage, r.total) for r in funnel_waterfall(empty, dt.date(2025, 7, 1)).collect()]
    assert got == [(1, "sessions", 0), (2, "product_views", 0), (3, "add_to_carts", 0), (4, "checkouts", 0),
                   (5, "purchases", 0)]


def test_zero_price_has_zero_margin_share(spark):
    m = models(spark, products=[
        dict(product_id=1, sku="A", product_name="free sample", category_id=1, unit_price=Decimal("0.00"),
             unit_cost=Decimal("1.00"), created_at=D(2024, 1, 1), updated_at=D(2024, 1, 1)),
        dict(product_id=2, sku="B", product_name="lamp", category_id=1, unit_price=Decimal("3.00"),
             unit_cost=Decimal("1.00"), created_at=D(2024, 1, 1), updated_at=D(2024, 1, 1))])
    got = {r.product_id: (r.unit_margin, r.margin_pct) for r in m.stg_products.collect()}
    assert got == {1: (Decimal("-1.00"), Decimal("0.0000")), 2: (Decimal("2.00"), Decimal("0.6667"))}


def test_usd_revenue_uses_the_rate_in_force(spark):
    from shoplake.operators.finance import revenue_daily_usd

    m = models(
        spark,
        shop_orders=[order(1, 1, D(2025, 5, 20), total="100.00", currency="EUR"),
                     order(2, 1, D(2025, 6, 3), total="100.00", currency="EUR"),
                     order(3, 1, D(2025, 7, 15), total="100.00", currency="EUR"),
                     order(4, 1, D(2025, 6, 3), total="50.00", currency="GBP"),
                     order(5, 1, D(2025, 6, 3), total="10.00")],
        currency_rates=[
            dict(currency_code="EUR", rate=Decimal("1.10"), rate_date=dt.date(2025, 5, 1)),
            dict(currency_code="EUR", rate=Decimal("1.20"), rate_date=dt.date(2025, 6, 1)),
            dict(currency_code="eur", rate=Decimal("9.99"), rate_date=dt.date(2025, 6, 1)),
            dict(currency_code="GBP", rate=Decimal("1.30"), rate_date=dt.date(2025, 6, 1)),
            dict(currency_code="GBP", rate=Decimal("1.31"), rate_date=dt.date(2025, 6, 1)),
            dict(currency_code="USD", rate=Decimal("1.00"), rate_date=dt.date(2025, 5, 1)),
        ])
    got = {(r.order_date, r.orders_count, r.unconverted_orders): r.gross_revenue_usd
           for r in revenue_daily_usd(m.fct_orders, m.raw("currency_rates")).collect()}
    assert got == {(dt.date(2025, 5, 20), 1, 0): Decimal("110.00"),
                   (dt.date(2025, 6, 3), 3, 1): Decimal("130.00"),
                   (dt.date(2025, 7, 15), 1, 0): Decimal("120.00")}
