"""Type-2 history (slowly changing dimensions) kept across nightly extracts.

A history row is one version of an entity with ``valid_from`` and ``valid_to``
(NULL while current). Applying an extract joins the current versions with the
extract on the key once (a full outer join), so each run costs one shuffle of
the current versions and the extract; closed versions pass through untouched.

Two ways to decide that a version changed:

- by timestamp: a strictly later ``updated_at`` closes the current version at
  that time and opens a new one from it; other differences are ignored. Where
  that time isn't later than all times in the key's history, as for a key that
  left and returns unchanged, the run time takes its place, so versions of one
  key never overlap;
- by check columns: any null-safe difference in the tracked columns closes the
  current version at the run time and opens a new one.

Keys missing from an extract close at the run time (no tombstone is written);
a key that returns later opens a new version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from shoplake.functions.columns import wall_clock

PRODUCT_COLUMNS = ["product_id", "sku", "product_name", "category_id", "unit_price", "unit_cost", "is_active",
                   "updated_at"]
CUSTOMER_COLUMNS = ["customer_id", "email", "first_name", "last_name", "country", "city", "signup_ts",
                    "marketing_channel", "is_active"]
CUSTOMER_TRACKED = ["email", "first_name", "last_name", "country", "city", "marketing_channel", "is_active"]

PRODUCT_HISTORY_DDL = (
    "product_id bigint, sku string, product_name string, category_id bigint, unit_price decimal(10,2), "
    "unit_cost decimal(10,2), is_active boolean, updated_at timestamp_ntz, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz"
)
CUSTOMER_HISTORY_DDL = (
    "customer_id bigint, email string, first_name string, last_name string, country string, city string, "
    "signup_ts timestamp_ntz, marketing_channel string, is_active boolean, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz"
)


class ConflictingExtractError(ValueError):
    """An extract holds two different rows for one key."""


def validated_extract(extract: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The extract's distinct rows over ``columns``; raises if a key still has two different rows."""
    rows = extract.select(*columns).distinct()
    clash = rows.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ConflictingExtractError(f"extract holds different rows for {key}={clash[0][key]}")
    return rows


def _differs(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"h.{c}").eqNullSafe(F.col(f"s.{c}")) for c in cols])


def _apply(history: DataFrame, source: DataFrame, key: str, columns: Sequence[str], run_ts: dt.datetime,
           opens_at: Column, changed: Column, closes_at: Column) -> DataFrame:
    run = wall_clock(run_ts)
    closed = history.where(F.col("valid_to").isNotNull())
    current = history.where(F.col("valid_to").isNull())
    j = current.alias("h").join(source.alias("s"), F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    in_h, in_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    out_cols = [*columns, "valid_from", "valid_to"]
    # Current versions carried forward: kept open, or closed by a change or a deletion.
    kept = j.where(in_h).select(
        *[F.col(f"h.{c}").alias(c) for c in columns],
        F.col("h.valid_from").alias("valid_from"),
        F.when(~in_s, run).when(changed, closes_at).alias("valid_to"),
    )
    # New versions: keys without a current version, and changed keys.
    opened = j.where(in_s & (~in_h | changed)).select(
        *[F.col(f"s.{c}").alias(c) for c in columns],
        opens_at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed.select(*out_cols).unionByName(kept).unionByName(opened)


def apply_timestamp_snapshot(history: DataFrame, extract: DataFrame, key: str, columns: Sequence[str],
                             run_ts: dt.datetime, updated_at: str = "updated_at") -> DataFrame:
    """Next history after one extract, versioned by the extract's own ``updated_at``.

    ``columns`` must include ``key`` and ``updated_at``.
    """
    latest = history.groupBy(key).agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("_latest"))
    source = validated_extract(extract, key, columns).join(latest, key, "left")
    starts = F.when(F.col(f"s.{updated_at}") <= F.col("s._latest"), wall_clock(run_ts)).otherwise(F.col(f"s.{updated_at}"))
    changed = F.coalesce(F.col(f"h.{key}").isNotNull() & F.col(f"s.{key}").isNotNull()
                         & (F.col(f"s.{updated_at}") > F.col(f"h.{updated_at}")), F.lit(False))
    return _apply(history, source, key, columns, run_ts,
                  opens_at=starts, changed=changed, closes_at=starts)


def apply_check_snapshot(history: DataFrame, extract: DataFrame, key: str, columns: Sequence[str],
                         tracked: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    """Next history after one extract: any null-safe change in ``tracked`` opens a version at ``run_ts``."""
    source = validated_extract(extract, key, columns)
    run = wall_clock(run_ts)
    changed = F.coalesce(F.col(f"h.{key}").isNotNull() & F.col(f"s.{key}").isNotNull() & _differs(tracked),
                         F.lit(False))
    return _apply(history, source, key, columns, run_ts, opens_at=run, changed=changed, closes_at=run)


def as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """The versions valid at ``ts``: ``valid_from <= ts < valid_to``, open-ended while current."""
    t = wall_clock(ts)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def join_as_of(facts: DataFrame, history: DataFrame, key: str, ts_col: str, prefix: str = "h_") -> DataFrame:
    """Left join each fact to the versions of its ``key`` valid at its ``ts_col``.

    The join is an equi-join on the key with the validity range as a join
    condition, so each key's facts meet only that key's few versions. A fact
    with no valid version keeps one row with NULL history columns.
    """
    h = history.select(*[F.col(c).alias(prefix + c) for c in history.columns])
    cond = (
        (F.col(key) == F.col(prefix + key))
        & (F.col(prefix + "valid_from") <= F.col(ts_col))
        & (F.col(prefix + "valid_to").isNull() | (F.col(ts_col) < F.col(prefix + "valid_to")))
    )
    return facts.join(h, cond, "left")


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Pairs of versions of one key whose ``[valid_from, valid_to)`` intervals intersect.

    The self-join is an equi-join on the key; each key has at most one version
    per applied extract, which bounds the pairs compared per key. The earlier
    start comes first; equal starts are listed once.
    """
    cols = history.columns
    a = history.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = history.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    far = wall_clock(dt.datetime(9999, 12, 31))
    a_end, b_end = F.coalesce("a_valid_to", far), F.coalesce("b_valid_to", far)
    first = (F.col("a_valid_from") < F.col("b_valid_from")) | (
        (F.col("a_valid_from") == F.col("b_valid_from"))
        & (F.struct(*[f"a_{c}" for c in cols]) < F.struct(*[f"b_{c}" for c in cols])))
    intersect = F.greatest("a_valid_from", "b_valid_from") < F.least(a_end, b_end)
    pairs = a.join(b, (F.col(f"a_{key}") == F.col(f"b_{key}")) & first & intersect, "inner")
    return pairs.select(F.col(f"a_{key}").alias("entity_id"), F.col("a_valid_from").alias("first_valid_from"),
                        F.col("b_valid_from").alias("second_valid_from"))


# ---------------------------------------------------------------- rebuilding from many extracts at once
#
# Applying N extracts one by one rewrites the history N times. The same history
# follows in one pass: per key, the extracts it appears in form presence streaks
# (broken by an extract that lacks the key); a version opens at a streak's first
# row or where the change rule fires against the row before, and closes at the
# next version of the streak or at the run time of the first extract after the
# streak. Every window is partitioned by the key, so the pass costs one shuffle,
# and a key's window holds at most one row per extract.


def _with_streaks(extracts: DataFrame, key: str) -> tuple[DataFrame, list]:
    dates = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    prev_of = F.create_map(*[x for a, b in zip(dates[1:], dates[:-1]) for x in (F.lit(a), F.lit(b))]) \
        if len(dates) > 1 else None
    w = Window.partitionBy(key).orderBy("extract_date")
    prev_date = F.element_at(prev_of, F.col("extract_date")) if prev_of is not None else F.lit(None)
    prev_present = F.lag("extract_date").over(w)
    new_streak = F.when(prev_present.isNull() | prev_date.isNull() | (prev_present != prev_date), 1).otherwise(0)
    return extracts.withColumn("_streak", F.sum(new_streak).over(w)), dates


def _close_of_streak(key: str, dates: list) -> Column:
    """Run time of the first extract after the streak's last one; NULL if the streak reaches the last extract."""
    last = F.max("extract_date").over(Window.partitionBy(key, "_streak"))
    if len(dates) < 2:
        return F.lit(None).cast("timestamp_ntz")
    next_of = F.create_map(*[x for a, b in zip(dates[:-1], dates[1:]) for x in (F.lit(a), F.lit(b))])
    return F.element_at(next_of, last).cast("timestamp_ntz")


def validated_extracts(extracts: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of many extracts; raises if an extract holds two different rows for one key."""
    rows = extracts.select("extract_date", *columns).distinct()
    clash = rows.groupBy("extract_date", key).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise ConflictingExtractError(
            f"extract {clash[0]['extract_date']} holds different rows for {key}={clash[0][key]}")
    return rows


def rebuild_timestamp_history(extracts: DataFrame, key: str, columns: Sequence[str],
                              updated_at: str = "updated_at") -> DataFrame:
    """The history that applying every extract in date order with the timestamp rule would leave."""
    rows, dates = _with_streaks(validated_extracts(extracts, key, columns), key)
    in_streak = Window.partitionBy(key, "_streak").orderBy("extract_date")
    prev_max = F.max(updated_at).over(in_streak.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_close", _close_of_streak(key, dates))
    opened = rows.withColumn("_prev_max", prev_max).where(
        F.col("_prev_max").isNull() | (F.col(updated_at) > F.col("_prev_max")))
    # Each start depends on all starts and ends before it; a key has at most one version per extract.
    ends = F.when(F.lead(updated_at).over(in_streak).isNull(), F.col("_close"))
    opened = opened.withColumn("_version", F.struct(
        F.col(updated_at).alias("updated"), F.col("extract_date").cast("timestamp_ntz").alias("run"), ends.alias("ends")))
    so_far = Window.partitionBy(key).orderBy("extract_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nothing = F.lit(None).cast("timestamp_ntz")

    def start(before: Column, version: Column) -> Column:
        return F.when(version["updated"] <= before["latest"], version["run"]).otherwise(version["updated"])

    valid_from = F.aggregate(
        F.collect_list("_version").over(so_far), F.struct(nothing.alias("start"), nothing.alias("latest")),
        lambda before, version: F.struct(
            start(before, version).alias("start"),
            F.greatest(before["latest"], start(before, version), version["ends"]).alias("latest")))["start"]
    opened = opened.withColumn("valid_from", valid_from)
    valid_to = F.coalesce(F.lead("valid_from").over(in_streak), F.col("_close"))
    return opened.select(*columns, "valid_from", valid_to.alias("valid_to"))


def rebuild_check_history(extracts: DataFrame, key: str, columns: Sequence[str],
                          tracked: Sequence[str]) -> DataFrame:
    """The history that applying every extract in date order with the check rule would leave."""
    rows, dates = _with_streaks(validated_extracts(extracts, key, columns), key)
    in_streak = Window.partitionBy(key, "_streak").orderBy("extract_date")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(in_streak)) for c in tracked])
    opens = (F.row_number().over(in_streak) == 1) | changed
    rows = rows.withColumn("_close", _close_of_streak(key, dates))
    opened = rows.withColumn("_opens", opens).where("_opens")
    start = F.col("extract_date").cast("timestamp_ntz")
    valid_to = F.coalesce(F.lead(start).over(in_streak), F.col("_close"))
    return opened.select(*columns, start.alias("valid_from"), valid_to.alias("valid_to"))


def without_open_version(landed: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Keys of ``landed`` without an open version in ``history``, and when their last version closed, if any."""
    known = history.groupBy(key).agg(F.bool_or(F.col("valid_to").isNull()).alias("_open"),
                                     F.max("valid_to").alias("last_valid_to"))
    ids = landed.select(key).distinct().join(known, key, "left")
    return ids.where("NOT coalesce(_open, false)").select(F.col(key).alias("entity_id"), "last_valid_to")
