"""Ancestor chains of a self-referencing category table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import broadcast_if_small


def category_full_path(categories: DataFrame, separator: str = " > ") -> DataFrame:
    """Per category: its root, the steps to reach it and the names from root to category.

    Walks one parent per iteration for all unfinished categories at once, so the
    number of Spark jobs is the depth of the deepest chain. A walk stops at a
    category with a NULL or unknown parent. A category whose walk revisits a node
    is in, or leads into, a cycle and gets NULL root, depth and path.
    """
    nodes = categories.select("category_id", "category_name", "parent_category_id")
    parents = broadcast_if_small(nodes.select(
        F.col("category_id").alias("p_id"), F.col("category_name").alias("p_name"),
        F.col("parent_category_id").alias("p_parent")))
    state = nodes.select(
        "category_id",
        F.col("category_id").alias("node"),
        F.col("parent_category_id").alias("next"),
        F.lit(0).alias("depth"),
        F.array("category_name").alias("names"),
        F.array("category_id").alias("seen"),
        F.lit(False).alias("cycle"),
    )
    done_parts = []
    while True:
        step = state.join(parents, F.col("next") == F.col("p_id"), "left")
        finished = F.col("p_id").isNull() | F.array_contains("seen", F.col("p_id"))
        step = step.withColumn("cycle", F.col("p_id").isNotNull() & F.array_contains("seen", F.col("p_id")))
        step = step.withColumn("_finished", finished).checkpoint(eager=True)
        done_parts.append(step.where("_finished").select("category_id", "node", "depth", "names", "cycle"))
        state = step.where(~F.col("_finished")).select(
            "category_id",
            F.col("p_id").alias("node"),
            F.col("p_parent").alias("next"),
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.array("p_name"), "names").alias("names"),
            F.concat("seen", F.array("p_id")).alias("seen"),
            F.lit(False).alias("cycle"),
        )
        if state.isEmpty():
            break
    done = done_parts[0]
    for part in done_parts[1:]:
        done = done.unionByName(part)
    ok = ~F.col("cycle")
    return done.select(
        "category_id",
        F.when(ok, F.col("node")).alias("root_category_id"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.array_join("names", separator)).alias("path"),
    )
