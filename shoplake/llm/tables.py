"""Helpers for stored intermediate tables and joins on skewed keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import is_small
from shoplake.session import fresh_work_dir

# Most distinct slots a filter table may hold; this bounds its broadcast whatever the input's size.
FILTER_SLOTS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result no longer depends on earlier stages, so a lost executor costs a reread, not a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, name: str, key: str, buckets: int) -> Iterator[DataFrame]:
    """Store ``df`` in buckets of ``key``, so that grouping by it moves no rows.

    The catalog knows the table inside of the ``with`` block only; its files stay in the shared work folder.
    """
    spark, table = df.sparkSession, f"llm_{name}_{uuid4().hex}"
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    df.write.format("parquet").option("compression", "zstd").option("path", fresh_work_dir(spark, f"llm-{name}")).bucketBy(
        min(max(buckets, 1), most), key).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")  # an external table: this forgets the name and leaves the files


def join_salted(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner", salts: int = 8) -> DataFrame:
    """``big.join(lookup, key, how)`` with each key's rows of ``big`` dealt over ``salts`` partitions.

    ``lookup`` must hold few rows per key; they are repeated once per salt.
    """
    left = big.withColumn("_salt", F.pmod(F.xxhash64(*[c for c in big.columns if c != key]), F.lit(salts)))
    right = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
    return left.join(right, [key, "_salt"], how).drop("_salt")


def join_lookup(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``big.join(lookup, key, how)``, which leaves ``big`` where it is while ``lookup`` is small enough to send around.

    ``lookup`` is counted for that, so it should be stored, and must hold few rows per key and a few numbers per row.
    """
    return big.join(F.broadcast(lookup), key, how) if is_small(lookup) else join_salted(big, lookup, key, how)


def _slot(column) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_SLOTS)).cast("int")


def possible_matches(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` may occur in ``wanted``; a join must follow to settle it.

    Keys are hashed to a fixed number of slots and only the occupied slots are broadcast. When ``wanted`` is so
    large that it fills them all, every row passes and the following join does all the work.
    """
    slots = wanted.select(_slot(F.col(wanted_key)).alias("_slot")).distinct()
    return df.withColumn("_slot", _slot(F.col(key))).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")
