"""Content-addressed manifest of a set of documents, with proofs that a document belongs to it unchanged.

Every document is a leaf, the SHA-256 digest of its columns. Per source, in order of their ids, runs of 16 nodes become
one node, the digest of their digests, until one is left; the sources' nodes are joined likewise up to a single root.
What is stored is a table of records, each digest with its children's digests.

To prove documents, requests descend from the root: the digits of a leaf's place, in base 16, say which child to follow,
and the other children of that record are collected. Requests that share the upper part of their way share its rows, so
the work stays in proportion to the number of nodes and no record is read by more than one row. Read backwards, the
collected digests lead from the leaf to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that become one; a place in a tree is read in digits of this base.
FANOUT, DIGIT_BITS = 16, 4
STEP = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """Tables of a manifest: ``leaves`` (source_key, doc_id, copy, leaf, rank), ``records`` (digest, children),
    ``sources`` (source_key, subroot, number, height: levels below the subroot), and the height above the subroots."""

    leaves: DataFrame
    records: DataFrame
    sources: DataFrame
    root: str | None
    height: int


def _digest(parts: Column) -> Column:
    return F.sha2(F.concat_ws("", parts), 256)


def _leaves(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Each document's digest. Rows that repeat a source and an id are numbered in the order of their digests."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    # NULL comes first, and no name equals it.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(key.alias("source_key"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       _digest(F.array(*parts)).alias("leaf"))
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("source_key", "doc_id").orderBy("leaf")))


def _ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's ``rank`` in its group, from 0, and the group's ``total``; no task needs to hold a whole group."""
    at = F.monotonically_increasing_id()  # the task's number and, in the lower 33 bits, the row's place in it
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", at), "placed")
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    slices = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    before = F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(group, "_task", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias("total"))
    return (placed.join(slices, [group, "_task"]).withColumn("rank", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_at", "_task", "_first", "_before"))


def _joined_up(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Join the nodes (tree, rank, total, digest) of every tree until one is left; return those and the records."""
    tops, records, level = [], [], nodes
    while True:
        tops.append(level.where("total = 1").select("tree", "digest"))
        level = level.where("total > 1")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, tops), records
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        level = level.groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).agg(
            children.alias("children"), F.ceil(F.first("total") / FANOUT).alias("total"))
        level = stored(level.withColumn("digest", _digest(F.col("children"))), "level")
        records.append(level.select("digest", "children"))


def _height(total: Column) -> Column:
    """Levels above ``total`` leaves."""
    return reduce(Column.__add__, [(total > FANOUT**k).cast("int") for k in range(63 // DIGIT_BITS)])


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """Digest all documents and join them into one root.

    ``docs`` needs ``doc_id``, ``source`` and the digested ``columns``; others are ignored. A NULL counts as ``-``, any
    other value as its length in bytes, a colon and its text, so that no two rows read alike. Rows that repeat an id
    are leaves of their own, NULL ids come first, and documents without a source form a source of their own. An empty
    table has no root.
    """
    leaves = stored(_ranked(_leaves(docs, columns), "source_key", "doc_id", "copy"), "leaves")
    nodes = leaves.select(F.col("source_key").alias("tree"), "rank", "total", F.col("leaf").alias("digest"))
    subroots, records = _joined_up(nodes)
    sources = leaves.where("rank = 0").select(F.col("source_key").alias("tree"), _height(F.col("total")).alias("height"))
    sources = _ranked(subroots.join(sources, "tree").withColumn("_all", F.lit(0)), "_all", "tree")
    sources = stored(sources.select(F.col("tree").alias("source_key"), F.col("digest").alias("subroot"), "height",
                                    F.col("rank").alias("number"), "total"), "sources")
    top, upper = _joined_up(sources.select(F.lit(0).alias("tree"), F.col("number").alias("rank"), "total",
                                           F.col("subroot").alias("digest")))
    root = top.first()
    height = sources.where("number = 0").select(_height(F.col("total"))).first()
    empty = docs.sparkSession.createDataFrame([], "digest string, children array<string>")
    records = stored(reduce(DataFrame.unionByName, records + upper, empty).dropDuplicates(["digest"]), "records")
    return Manifest(leaves.drop("total"), records, sources.drop("total"), root and root.digest, height[0] if height else 0)


def _others(children: str, digit: str) -> Column:
    """The children on the left and on the right of the chosen one, each side as one text."""
    return F.expr(f"struct(array_join(slice({children}, 1, cast({digit} AS int)), '') AS left, "
                  f"array_join(slice({children}, cast({digit} AS int) + 2, {FANOUT}), '') AS right)")


def _descend(frontier: DataFrame, records: DataFrame) -> DataFrame:
    """From every node to its children; each takes along what was not chosen on its way."""
    opened = frontier.join(records, "digest").drop("digest")
    kept = [c for c in opened.columns if c not in ("children", "rank", "path")]
    opened = opened.select(*kept, "rank", "path", "children", F.posexplode("children").alias("_digit", "digest"))
    return opened.select(*kept, "digest", (F.col("rank") * FANOUT + F.col("_digit")).alias("rank"),
                         F.concat("path", F.array(_others("children", "_digit"))).alias("path"))


def _requested(nodes: DataFrame, runs: DataFrame, level: int) -> DataFrame:
    """Those ``nodes``, ``level`` levels above the leaves, on whose way down a requested leaf lies."""
    ways = runs.select("source_key", F.shiftright("rank", DIGIT_BITS * (level - 1)).alias("rank")).distinct()
    return nodes.join(ways, ["source_key", "rank"], "left_semi")


def _ways(spark: SparkSession, manifest: Manifest, runs: DataFrame) -> DataFrame:
    """For every requested run of leaves its record's children and the path from the root to it."""
    start = spark.range(1).select(F.lit(manifest.root).alias("digest"), F.lit(0).cast("bigint").alias("rank"),
                                  F.array().cast(STEP).alias("path"))
    for _ in range(manifest.height):
        start = _descend(start, manifest.records)
    sources = manifest.sources.select("source_key", "height", "subroot", F.col("number").alias("rank"))
    level = sources.join(start, "rank").select("source_key", "height", "subroot", "digest", "path",
                                               F.lit(0).cast("bigint").alias("rank"))
    level = stored(level, "subroots")
    alone = level.where("height = 0").withColumn("children", F.array("digest"))
    arrived = [alone]
    for height in range(manifest.sources.agg(F.max("height")).first()[0], 0, -1):
        due = _requested(level.where(F.col("height") == height), runs, height)
        if height == 1:
            arrived.append(due.join(manifest.records, "digest").select(*alone.columns))
        else:
            below = _descend(due, manifest.records).withColumn("height", F.lit(height - 1))
            level = stored(below.unionByName(level.where(F.col("height") < height)), "ways")
    return reduce(DataFrame.unionByName, arrived)


def verify(manifest: Manifest, docs: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Prove that ``docs``, all or some of the manifest's documents, are still what the manifest was built from.

    Returns one row per document: source, doc_id, leaf (as in the manifest), subroot (of its source), root, proof (per
    level, from the leaf to the root, the digests on its left and on its right), folded_root (what the document as it
    is now and the proof lead to) and verified (whether that is the root). Rows that repeat a source and an id are
    compared in the order of their digests. For a document that the manifest lacks, verified is false and the other
    results are NULL.
    """
    now = _leaves(docs, columns).withColumnRenamed("leaf", "now")
    found = now.join(manifest.leaves, (now.source_key == manifest.leaves.source_key) & now.doc_id.eqNullSafe(
        manifest.leaves.doc_id) & (now.copy == manifest.leaves.copy), "left").select(
        now.source_key, now.doc_id, "now", "leaf", F.col("rank").alias("place"))
    found = stored(found, "requests")
    runs = found.where("leaf IS NOT NULL").groupBy("source_key", F.shiftright("place", DIGIT_BITS).alias("rank")).agg(
        F.collect_list(F.struct("doc_id", "now", "leaf", "place")).alias("documents"))
    source = F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)).alias("source")
    lost = found.where("leaf IS NULL").select(source, "doc_id", "leaf", *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("subroot", "string"), ("root", "string"), ("proof", STEP), ("folded_root", "string"))],
        F.lit(False).alias("verified"))
    if manifest.root is None:
        return lost
    runs = stored(runs, "requested-runs")
    each = _ways(docs.sparkSession, manifest, runs).join(runs, ["source_key", "rank"]).select(
        "source_key", "subroot", "height", "path", "children", F.inline("documents"))
    own = F.concat("path", F.array(_others("children", f"(place & {FANOUT - 1})")))
    proof = F.reverse(F.when(F.col("height") == 0, F.col("path")).otherwise(own))
    each = each.select(source, "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"), proof.alias("proof"), "now")
    folded = F.aggregate("proof", F.col("now"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    each = each.withColumn("folded_root", folded).drop("now")
    return each.withColumn("verified", F.col("folded_root") == F.col("root")).unionByName(lost)
