"""Clickstream streams: exactly-once landing across restarts and live funnels."""

import datetime as dt
import os

from shoplake.session import fresh_work_dir
from shoplake.sources.schemas import raw_schema
from shoplake.streaming import events as ev

D = dt.datetime


def event(eid, session, name, landed, ts=None, order_id=None):
    return (eid, session, ts or D(2025, 6, 1, 10), name, None, order_id, landed)


def drop_file(spark, source, rows, i):
    # Each call delivers one new file, stamped later than the previous ones.
    staging = f"{source}_staging/{i}"
    spark.createDataFrame(rows, raw_schema("web_events")).coalesce(1).write.parquet(staging)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            target = f"{source}/{i:04d}.parquet"
            os.rename(f"{staging}/{f}", target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def test_ingest_drops_copies_and_quarantines_across_restarts(spark):
    root = fresh_work_dir(spark, "test_ingest").removeprefix("file:")
    source = f"{root}/source"
    os.makedirs(source)
    drop_file(spark, source, [event(1, "s1", "Page_View", D(2025, 6, 1, 11)),
                              event(1, "s1", "Page_View", D(2025, 6, 1, 12)),
                              event(2, None, "purchase", D(2025, 6, 1, 11))], 0)
    args = (spark, source, f"{root}/out", f"{root}/quarantine", f"{root}/cp")
    ev.ingest_web_events(*args).awaitTermination()
    # The stream stops; a late copy of event 1 and a new event arrive; the job restarts.
    drop_file(spark, source, [event(1, "s1", "page_view", D(2025, 6, 5)), event(3, "s2", "Purchase", D(2025, 6, 5),
                                                                              order_id=9)], 1)
    ev.ingest_web_events(*args).awaitTermination()
    ev.ingest_web_events(*args).awaitTermination()  # nothing new: nothing written
    got = sorted((r.event_id, r.event_name, r._ingested_at) for r in ev.read_landed_events(spark, f"{root}/out")
                 .collect())
    assert got == [(1, "page_view", D(2025, 6, 1, 11)), (3, "purchase", D(2025, 6, 5))]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_replayed_batch_overwrites_its_own_output(spark):
    root = fresh_work_dir(spark, "test_replay")
    batch = spark.createDataFrame([event(1, "s1", "view", D(2025, 6, 1))], raw_schema("web_events"))
    ev.land_event_batch(batch, 0, f"{root}/out", f"{root}/q")
    ev.land_event_batch(batch, 0, f"{root}/out", f"{root}/q")
    assert ev.read_landed_events(spark, f"{root}/out").count() == 1


def test_session_funnel_state_survives_restarts(spark):
    root = fresh_work_dir(spark, "test_funnel").removeprefix("file:")
    source = f"{root}/source"
    os.makedirs(source)
    drop_file(spark, source, [event(1, "s1", "page_view", D(2025, 6, 1)), event(2, "s1", "add_to_cart", D(2025, 6, 1)),
                              event(9, "zz", "purchase", D(2025, 6, 1))], 0)
    args = (spark, source, f"{root}/updates", f"{root}/cp")
    ev.track_session_funnels(*args).awaitTermination()
    # Late events (one a redelivered copy) arrive after a restart.
    drop_file(spark, source, [event(2, "s1", "add_to_cart", D(2025, 6, 2)),
                              event(3, "s1", "purchase", D(2025, 6, 3), order_id=7)], 1)
    ev.track_session_funnels(*args).awaitTermination()
    sessions = spark.createDataFrame(
        [("s1", 5, D(2025, 6, 1), None, None, None, None, None, D(2025, 6, 1)),
         ("s2", None, D(2025, 6, 1), None, None, None, None, None, D(2025, 6, 1))], raw_schema("web_sessions"))
    got = {r.session_id: r for r in ev.current_session_funnels(spark, sessions, f"{root}/updates").collect()}
    s1 = got["s1"]
    assert (s1.event_count, s1.reached_add_to_cart, s1.reached_purchase, s1.purchase_order_id) == (3, True, True, 7)
    assert got["s2"].event_count == 0 and got["s2"].reached_page_view is False and "zz" not in got


def test_bounded_dedup_matches_exact_when_copies_are_timely(spark):
    root = fresh_work_dir(spark, "test_funnel_bounded").removeprefix("file:")
    source = f"{root}/source"
    os.makedirs(source)
    drop_file(spark, source, [event(1, "s1", "page_view", D(2025, 6, 1)), event(2, "s1", "purchase", D(2025, 6, 1),
                                                                               order_id=4)], 0)
    drop_file(spark, source, [event(2, "s1", "purchase", D(2025, 6, 2), order_id=4)], 1)
    ev.track_session_funnels(spark, source, f"{root}/updates", f"{root}/cp", dedup_within="30 days").awaitTermination()
    sessions = spark.createDataFrame([("s1", 5, D(2025, 6, 1), None, None, None, None, None, D(2025, 6, 1))],
                                     raw_schema("web_sessions"))
    row = ev.current_session_funnels(spark, sessions, f"{root}/updates").first()
    assert (row.event_count, row.reached_purchase, row.purchase_order_id) == (2, True, 4)
