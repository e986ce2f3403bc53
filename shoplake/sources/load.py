"""Landing jobs: typed loads with quarantine, the rate lookup and the order upsert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from shoplake.functions.columns import wall_clock

from shoplake.operators.dedup import latest_per_key
from shoplake.sources import store
from shoplake.sources.raw import read_raw
from shoplake.sources.schemas import RAW_KEYS, REQUIRED_COLUMNS



def missing_required(columns: Sequence[str]):
    """The first required column that is NULL in a row, else NULL."""
    if not columns:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def current_rows(df: DataFrame, table: str) -> DataFrame:
    """Reduce a landed table to one row per key: the latest ``_ingested_at``, copies once."""
    keys = RAW_KEYS[table]
    if "_ingested_at" in df.columns:
        return latest_per_key(df, keys)
    return df.dropDuplicates(keys) if keys != df.columns else df.distinct()


def land_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (current loadable rows, quarantined rows with the failing column)."""
    tagged = df.withColumn("_failed_column", missing_required(REQUIRED_COLUMNS[table]))
    quarantined = tagged.where(F.col("_failed_column").isNotNull())
    loadable = current_rows(tagged.where(F.col("_failed_column").isNull()).drop("_failed_column"), table)
    return loadable, quarantined


def load_raw_tables(spark: SparkSession, location: str, target: str,
                    tables: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Land each table of ``location`` below ``target`` and return per-table counts.

    Each table is read with its declared schema, split into loadable and
    quarantined rows, reduced to one current row per key and written as a new
    version of ``<target>/<table>``; quarantined rows go to
    ``<target>/_quarantine/<table>`` with the failing column. A version becomes
    current only once fully written, so a rerun replaces the previous load and
    the same input gives the same tables. Counts come from the written tables.
    """
    from concurrent.futures import ThreadPoolExecutor

    def land(table: str) -> DataFrame:
        df = read_raw(spark, location, table)
        loadable, quarantined = land_table(df, table)
        v = store.write_next(loadable, f"{target}/{table}")
        q = store.write_next(quarantined, f"{target}/_quarantine/{table}")
        loaded = spark.read.parquet(store.version_path(f"{target}/{table}", v))
        qrows = spark.read.parquet(store.version_path(f"{target}/_quarantine/{table}", q))
        zero = F.lit(0).cast("bigint")
        counts = [
            df.select(F.lit(1).cast("bigint").alias("rows_read"), zero.alias("rows_quarantined"),
                      zero.alias("rows_loaded")),
            qrows.select(zero.alias("rows_read"), F.lit(1).cast("bigint").alias("rows_quarantined"),
                         zero.alias("rows_loaded")),
            loaded.select(zero.alias("rows_read"), zero.alias("rows_quarantined"),
                          F.lit(1).cast("bigint").alias("rows_loaded")),
        ]
        return reduce(DataFrame.unionByName, counts).agg(
            *[F.coalesce(F.sum(c), zero).alias(c) for c in ("rows_read", "rows_quarantined", "rows_loaded")]
        ).select(F.lit(table).alias("table_name"), "rows_read", "rows_quarantined", "rows_loaded")

    # Tables are independent: they land as concurrent jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(land, tables))
    return reduce(DataFrame.unionByName, rows)


# Column defaults of the landing schema: they fill columns a source lacks, never NULL values.
COLUMN_DEFAULTS = {("customers", "is_active"): True, ("products", "is_active"): True,
                   ("shop_orders", "currency"): "USD"}


class LoadRejected(ValueError):
    """A load would break a key or a required column; nothing was written."""


def conform(df: DataFrame, table: str, run_ts=None) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their declared types.

    A column the source lacks is filled with its default (or NULL); extra
    source columns are dropped; ``_ingested_at`` is stamped with ``run_ts``
    when given.
    """
    from shoplake.sources.schemas import raw_schema

    cols = []
    for field in raw_schema(table).fields:
        if field.name == "_ingested_at" and run_ts is not None:
            cols.append(wall_clock(run_ts).cast(field.dataType).alias(field.name))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(COLUMN_DEFAULTS.get((table, field.name))).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_raw(df: DataFrame, table: str, target: str, run_ts=None) -> int:
    """Replace the landed ``table`` at ``target`` with ``df`` and return the number of rows written.

    The rows are conformed to the declared schema and validated first: a
    repeated or NULL key, or a NULL required column, rejects the whole load and
    leaves the previous version current. An empty input writes an empty table.
    Rerunning with the same input gives the same table.
    """
    rows = conform(df, table, run_ts)
    keys = RAW_KEYS[table]
    required = [*keys, *REQUIRED_COLUMNS[table]]
    problems = rows.agg(
        F.count_if(F.lit(False) if not required else
                   reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct(*[F.col(k) for k in keys])).alias("repeats"),
    ).first()
    if problems["nulls"] or problems["repeats"]:
        raise LoadRejected(f"{table}: {problems['nulls']} rows lack a required value, "
                           f"{problems['repeats']} repeat a key")
    v = store.write_next(rows, target)
    return rows.sparkSession.read.parquet(store.version_path(target, v)).count()


def load_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV lookup with declared types, failing on a malformed value."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def store_failures(violations: DataFrame, path: str) -> int:
    """Keep a check's failing rows as an audit table at ``path``; returns how many there were."""
    violations.write.mode("errorifexists").parquet(path)
    return violations.sparkSession.read.parquet(path).count()


def with_descriptions(df: DataFrame, description: str = "", columns: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` with descriptions in its schema metadata, where any reader of its files sees them.

    Column descriptions become each column's ``comment``; the table's goes on
    every column as ``table_comment``.
    """
    for name in df.columns:
        meta = {}
        if columns and name in columns:
            meta["comment"] = columns[name]
        if description:
            meta["table_comment"] = description
        if meta:
            df = df.withMetadata(name, meta)
    return df


def write_mart(df: DataFrame, path: str, description: str = "",
               column_descriptions: Mapping[str, str] | None = None) -> int:
    """Write a mart with its descriptions as the next version at ``path``."""
    return store.write_next(with_descriptions(df, description, column_descriptions), path)


def load_currency_rates(rates: DataFrame) -> DataFrame:
    """The rate lookup's distinct valid rows: code and rate present and the rate not negative."""
    valid = rates.where(F.col("currency_code").isNotNull() & F.col("rate").isNotNull() & (F.col("rate") >= 0))
    return valid.select("currency_code", "rate", "rate_date").distinct()


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV of rates with declared types, failing on a malformed value."""
    return load_seed(spark, path, "currency_code string, rate decimal(10,6), rate_date date")


def merge_latest(current: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order_col: str = "_ingested_at") -> DataFrame:
    """Merge ``batch`` into ``current``: per key, the row with the greatest ``order_col`` wins.

    An older row never replaces a newer one, so merging a batch twice, or batches
    in any order, gives the same table.
    """
    return latest_per_key(current.unionByName(batch), keys, order_col)


UPSERT_LOG_DDL = "batch string, compacted boolean"


def _delta_path(target: str, name: str) -> str:
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in name)
    return f"{target}/deltas/batch={safe}"


def merged_table(spark: SparkSession, target: str, keys: Sequence[str], schema: str,
                 pending: Sequence[str] | None = None) -> DataFrame:
    """The merged table at ``target``: per key, the latest row of the base and the pending deltas.

    ``pending`` defaults to the batches the log lists as not yet compacted.
    """
    if pending is None:
        log = store.read_current(spark, f"{target}/_batches", UPSERT_LOG_DDL).collect()
        pending = [r["batch"] for r in log if not r["compacted"]]
    base = store.read_current(spark, f"{target}/table", schema)
    if not pending:
        return base
    deltas = spark.read.schema(schema).parquet(*[_delta_path(target, b) for b in pending])
    return merge_latest(base, deltas.select(*base.columns), keys)


def upsert_batches(spark: SparkSession, batches: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
                   target: str, keys: Sequence[str], schema: str, compact_every: int = 8) -> DataFrame:
    """Merge named batches, in order, into the stored table at ``target`` and return the merged table.

    Merge on read: each batch is written once to its own delta folder and then
    recorded in a batch log; the table is the latest row per key over the
    compacted base and the logged deltas. Every ``compact_every`` batches the
    deltas are folded into a new version of the base, so a batch costs a write
    of its own rows, not of the whole table.

    Reruns are safe at every step: a batch already logged is skipped; a delta
    written but not logged is overwritten by the rerun; a base version written
    before the log marks its batches compacted only repeats rows the merge
    absorbs, since keeping the latest row per key is idempotent. For the same
    reason the result does not depend on batch order or repetition.
    """
    items = list(batches.items()) if isinstance(batches, Mapping) else list(batches)
    columns = StructType.fromDDL(schema).fieldNames()
    log_root = f"{target}/_batches"
    log = {r["batch"]: r["compacted"] for r in store.read_current(spark, log_root, UPSERT_LOG_DDL).collect()}
    for name, batch in items:
        if name in log:
            continue
        batch.select(*columns).write.mode("overwrite").parquet(_delta_path(target, name))
        log[name] = False
        pending = [b for b, done in log.items() if not done]
        if len(pending) >= compact_every:
            store.write_next(merged_table(spark, target, keys, schema, pending), f"{target}/table")
            log = {b: True for b in log}
        store.write_next(spark.createDataFrame(sorted(log.items()), UPSERT_LOG_DDL).coalesce(1), log_root)
    return merged_table(spark, target, keys, schema)
