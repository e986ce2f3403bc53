"""Joins that split hot keys give the same rows as plain joins."""

from pyspark.sql import functions as F

from shoplake.operators.joins import hot_keys, join_splitting_hot_keys
from shoplake.plans.models import ShopModels
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_split_join_equals_plain_join(spark):
    # A third of the rows share key 7; NULL keys are kept by the left join.
    big = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None)
                                   .otherwise(F.col("id") % 40).alias("k"), F.col("id"))
    lookup = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    counts = big.groupBy("k").count()
    hot = hot_keys(counts, "k", threshold=500)
    assert hot == [7]
    for how in ("left", "inner"):
        assert_same_rows(join_splitting_hot_keys(big, lookup, "k", how, hot).collect(),
                         big.join(lookup, "k", how).collect())


def test_marts_with_forced_hot_customers_are_unchanged(spark):
    loc = data_dir("sf0.01")
    plain, split = ShopModels(spark, loc), ShopModels(spark, loc, hot_key_rows=20)
    assert split.hot_customers and not plain.hot_customers
    assert_same_rows(split.fct_orders.collect(), plain.fct_orders.collect())
    assert_same_rows(split.fct_customer_cohorts.collect(), plain.fct_customer_cohorts.collect())
    assert "BroadcastHashJoin" in split.fct_orders._jdf.queryExecution().executedPlan().toString()


def test_relationship_check_with_forced_hot_keys_is_unchanged(spark):
    from shoplake.plans.checks import check_relationships

    loc = data_dir("sf0.01")
    assert_same_rows(check_relationships(spark, loc, hot_key_rows=5).collect(),
                     check_relationships(spark, loc).collect())
