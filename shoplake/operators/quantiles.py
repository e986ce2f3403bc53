"""Exact tiles (``ntile``) over a whole table without a single-task sort.

``ntile(n) OVER (ORDER BY ...)`` with no partition moves every row into one task.
Here the rows are range-partitioned on the full sort key (ties broken by a unique
column, so the key is unique and every range stays small), sorted within each
range and checkpointed, which fixes the ranges for every later read. A count
per range gives each range's starting rank; a row's rank is that offset plus
its position in the range, read from ``monotonically_increasing_id`` of the
checkpointed, sorted partition. No other shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shoplake.session import ensure_checkpoint_dir

# Rows per range partition aimed at when ranking.
ROWS_PER_RANGE = 2_000_000
# Up to this many rows, one task sorts them all (a plain window); beyond, ranges are ranked in parallel.
SINGLE_TASK_MAX_ROWS = 200_000


def tile_of_rank(rank0: Column, n: int, tiles: int) -> Column:
    """Tile number (1-based) of zero-based rank ``rank0`` among ``n`` rows split into ``tiles`` groups.

    Groups are consecutive, differ in size by at most one, larger groups first.
    """
    q, r = divmod(n, tiles)
    big = r * (q + 1)
    k = rank0.cast("bigint")
    in_big = (k / F.lit(q + 1)).cast("bigint") + 1
    if q == 0:
        return in_big.cast("int")
    in_small = F.lit(r) + ((k - F.lit(big)) / F.lit(q)).cast("bigint") + 1
    return F.when(k < F.lit(big), in_big).otherwise(in_small).cast("int")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank0",
                rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """Attach a zero-based rank by ``order`` (which must be a unique, total order) and return the row count."""
    ensure_checkpoint_dir(df.sparkSession)
    # The input is read three times (count, range sample, shuffle): keep it once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    if n == 0:
        df.unpersist()
        return df.withColumn(rank_col, F.lit(None).cast("bigint")), 0
    parts = max(1, -(-n // rows_per_range))
    # A reliable checkpoint recomputes its input unless that input is kept.
    sorted_ranges = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).persist(
        StorageLevel.MEMORY_AND_DISK)
    ranged = sorted_ranges.checkpoint(eager=True)
    sorted_ranges.unpersist()
    df.unpersist()
    pid = F.spark_partition_id()
    counts = dict(ranged.groupBy(pid.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(ranged.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ranged.withColumn(rank_col, offset + position), n


def add_tile(df: DataFrame, order: Sequence[Column], tiles: int, out_col: str,
             single_task_max_rows: int = SINGLE_TASK_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Add ``out_col`` = ``ntile(tiles)`` over ``order``.

    The row count is checked first (or ``small`` says its outcome): at most
    ``single_task_max_rows`` rows are tiled by a plain window in one task; more
    are ranked range by range.
    """
    if small is None:
        small = single_task_max_rows > 0 and df.limit(single_task_max_rows + 1).count() <= single_task_max_rows
    if small:
        from pyspark.sql import Window

        return df.withColumn(out_col, F.ntile(tiles).over(Window.orderBy(*order)).cast("int"))
    ranked, n = global_rank(df, order)
    if n == 0:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    return ranked.withColumn(out_col, tile_of_rank(F.col("rank0"), n, tiles)).drop("rank0")
