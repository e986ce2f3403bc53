"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a dimension may have and still be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; every task counts its own."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count runs once, on the small side only. Beyond the bound the frame is
    returned unmarked, and the planner uses a shuffled join instead.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


# A key holding more rows than this on the big side of a join is treated as hot, if it also holds more than a
# thousandth of all rows; so there are never more than a thousand hot keys.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_SHARE = 1_000


def hot_keys(key_counts: DataFrame, key: str, count_col: str = "count", threshold: int = HOT_KEY_ROWS) -> list:
    """Keys whose row count in ``key_counts`` (one row per key) makes them hot; NULL is never one of them."""
    known = key_counts.where(F.col(key).isNotNull())
    most, total = known.agg(F.max(count_col), F.sum(count_col)).first()
    least = max(threshold, (total or 0) // HOT_KEY_SHARE)
    if most is None or most <= least:
        return []
    return [r[0] for r in known.where(F.col(count_col) > least).select(key).collect()]


def join_splitting_hot_keys(big: DataFrame, lookup: DataFrame, key: str, how: str, hot: list) -> DataFrame:
    """``big.join(lookup, key, how)`` with the rows of ``hot`` keys joined by broadcast.

    ``lookup`` must hold few rows per key (a dimension or per-key aggregate), so
    its hot-key rows are a bounded broadcast. The hot keys' many big-side rows
    then never meet in one shuffle partition; the other keys take an ordinary
    shuffled join.
    """
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))  # a NULL key is not hot
    not_hot = ~is_hot
    hot_part = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
    rest = big.where(not_hot).join(lookup.where(not_hot), key, how)
    return hot_part.unionByName(rest)
