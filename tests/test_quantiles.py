"""Distributed tiles equal a single-task ``ntile`` on the same order."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators.quantiles import add_tile, global_rank, tile_of_rank


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 1000])
def test_tile_formula_matches_ntile(spark, n):
    df = spark.range(n).withColumn("v", (F.col("id") * 7919) % 13)
    expected = df.withColumn("t", F.ntile(5).over(Window.orderBy("v", "id")))
    got = add_tile(df, [F.col("v").asc(), F.col("id").asc()], 5, "t", single_task_max_rows=0)
    assert sorted(got.select("id", "t").collect()) == sorted(expected.select("id", "t").collect())


def test_hot_value_is_split_across_ranges(spark):
    # A third of the rows share one value; the unique tie-breaker keeps ranges even.
    df = spark.range(3000).withColumn("v", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")))
    ranked, n = global_rank(df, [F.col("v").desc(), F.col("id").asc()], rows_per_range=400)
    assert n == 3000
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 1500
    expected = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")) - 1)
    assert sorted(ranked.select("id", "rank0").collect()) == sorted(expected.select("id", "r").collect())


def test_tile_of_rank_sizes(spark):
    df = spark.range(12).select(tile_of_rank(F.col("id"), 12, 5).alias("t"))
    assert [r.t for r in df.collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]
