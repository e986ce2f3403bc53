"""Reduce versioned landed rows to the current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "_ingested_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows tied on key and ``order_col`` are exact copies in the landed tables, so
    any of them is the answer. ``row_number() == 1`` is planned as a window group
    limit: each map task keeps one row per key before the shuffle, so a key with
    a huge number of versions does not land whole in one task. Rows with a NULL
    key are kept one per distinct NULL-key group as any other key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_rows(df: DataFrame, keys: Sequence[str], order_col: str = "_ingested_at") -> DataFrame:
    """Every different row that shares its key's greatest ``order_col``.

    Exact copies count once, so a key keeps several rows only where its newest rows contradict each other.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank").distinct()


def with_current(df: DataFrame, keys: Sequence[str], order_col: str = "_ingested_at") -> DataFrame:
    """``newest_rows`` with ``_current``, true for one row of each key: the row that ``latest_per_key`` may pick.

    Both come from one shuffle, so a table that is stored this way never has to be reduced again. That shuffle keeps
    ranges of keys together: ids are given out over time, so rows that belong together, such as a session's events,
    mostly stay in one file, where they compress well and can be rolled up before the next shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return newest_rows(df.repartitionByRange(*keys), keys, order_col).withColumn("_current", F.row_number().over(w) == 1)


def in_parts(df: DataFrame, keys: Sequence[str], rows: int = 250_000) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``rows`` rows, so that a task's memory doesn't grow with the table.

    There are two parts at least: a union reads its inputs that have a single one in one task, which then holds them all.
    """
    return df.repartition(max(2, -(-df.count() // rows)), *keys)
