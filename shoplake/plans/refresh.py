"""The nightly job: rebuild every model, audit it, publish only a clean run.

Write-audit-publish on plain Parquet:

1. The current rows of each landed table, then each layer of models, are written
   under a new run folder and read back, so every later model and check reads
   stored results instead of recomputing its inputs (the order rollups, for
   example, are computed once for all marts).
2. Every declared check runs over the written tables (cheap scans); the rows that
   break a check are kept as audit tables of the run.
3. Only if all checks pass does the run become the published one: a new version
   of a small pointer table names it. Readers resolve marts through the pointer,
   so they see either the previous run or the new one, never a mix. The pointer
   also names the current version of the histories that ``nightly_run`` extends.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.columns import ratio
from shoplake.operators import finance, quality
from shoplake.operators.dedup import with_current
from shoplake.plans import history
from shoplake.plans.checks import SHOP_TABLES, custom_checks
from shoplake.plans.descriptions import COLUMNS, TABLES
from shoplake.plans.models import ShopModels
from shoplake.plans.params import AS_OF, FUTURE_ORDERS_RUN_TS
from shoplake.session import fresh_work_dir
from shoplake.sources import store
from shoplake.sources.load import store_failures, with_descriptions
from shoplake.sources.raw import read_raw
from shoplake.sources.schemas import RAW_KEYS

STAGED = ["stg_customers", "stg_categories", "stg_products", "stg_orders", "stg_order_items", "stg_payments",
          "stg_shipments", "stg_web_sessions", "stg_web_events"]
INTERMEDIATE = ["orders_enriched", "customer_first_order", "session_funnel"]
CORE = ["dim_customers", "dim_products", "fct_orders", "fct_order_items"]
MARTS = ["fct_revenue_daily", "fct_margin_by_category", "fct_payments_summary", "fct_customer_cohorts",
         "fct_funnel_daily", "fct_channel_attribution"]
PUBLISHED_DDL = ("run_id string, run_path string, published_at timestamp_ntz, product_history string, "
                 "customer_history string")
REFRESH_REPORT_DDL = (
    "check_name string, model string, column_name string, kind string, failures bigint, status string, "
    "run_path string, published boolean"
)


# Date column of each date-keyed model. Rows are sorted by it within each
# written file (a local sort, no shuffle), so Parquet row-group statistics let
# date-window reads of the stored table skip most of it.
DATE_KEYS = {
    "stg_orders": "order_date", "stg_web_events": "event_date", "stg_web_sessions": "session_date",
    "orders_enriched": "order_date", "session_funnel": "session_date", "fct_orders": "order_date",
    "fct_order_items": "order_date",
}


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name in DATE_KEYS:
        df = df.sortWithinPartitions(DATE_KEYS[name])
    df = with_descriptions(df, TABLES.get(name, ""), COLUMNS if name in TABLES else None)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def _store_all(spark: SparkSession, frames: dict[str, DataFrame], run_path: str, parallelism: int = 16
               ) -> dict[str, DataFrame]:
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(_store, spark, df, f"{run_path}/{name}") for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def build_and_audit(spark: SparkSession, location: str, run_path: str, as_of: dt.date = AS_OF,
                    run_ts: dt.datetime = FUTURE_ORDERS_RUN_TS, keep_failures: bool = True) -> list[tuple]:
    """Write every model of the tables at ``location`` under ``run_path`` and run all declared checks on them.

    Returns one report tuple per check. With ``keep_failures`` the rows that break a
    check are kept under ``run_path/_audit/<check>``.
    """
    from shoplake.plans.marts import dim_dates

    # Reduced to current rows once: the staged models and every check of a landed table read these.
    landed = _store_all(spark, {t: with_current(read_raw(spark, location, t), RAW_KEYS[t]) for t in SHOP_TABLES},
                        f"{run_path}/_landed")
    m = ShopModels(spark, location, {t: df.where("_current") for t, df in landed.items()}, as_of, versioned=False)
    stored: dict[str, DataFrame] = {}
    # Models of one layer are independent: their writes run as concurrent jobs.
    for layer in (STAGED, INTERMEDIATE, CORE):
        written = _store_all(spark, {name: getattr(m, name) for name in layer}, run_path)
        for name, df in written.items():
            m.use(name, df)
        stored.update(written)
    last = {name: getattr(m, name) for name in MARTS}
    last["dim_customers_rfm"] = m.dim_customers_rfm("best_is_1")
    last["dim_dates"] = dim_dates(spark, location)
    last["revenue_daily_usd"] = finance.revenue_daily_usd(m.fct_orders, m.raw("currency_rates"))
    stored.update(_store_all(spark, last, run_path))

    models: dict[str, DataFrame] = {t: df.drop("_current") for t, df in landed.items()}
    models["currency_rates"] = m.raw("currency_rates")
    models.update(stored)
    # The stored share is NULL where it doesn't fit its type; the check needs every share.
    share = ratio("unit_margin", "unit_price", on_zero=F.lit(0), precision=22)
    models["stg_products"] = models["stg_products"].withColumn("margin_pct", share)
    custom = custom_checks(m, run_ts)
    report_rows = quality.evaluate_checks(models, custom)
    if keep_failures:
        declared = {check.name: check for check in quality.DECLARED_CHECKS}
        failing = {r[0]: custom[r[0]] if r[0] in custom else quality.failing_rows(declared[r[0]], models, r[4])
                   for r in report_rows if r[5] != "pass"}
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(lambda item: store_failures(item[1], f"{run_path}/_audit/{item[0]}"), failing.items()))
    return report_rows


def _point_to(spark: SparkSession, target: str, **changes) -> None:
    """Write the next version of the pointer at ``target``; what ``changes`` doesn't name stays."""
    rows = store.read_current(spark, f"{target}/published", PUBLISHED_DDL).collect()
    pointer = (rows[0].asDict() if rows else {}) | changes
    names = StructType.fromDDL(PUBLISHED_DDL).fieldNames()
    store.write_next(spark.createDataFrame([tuple(pointer.get(n) for n in names)], PUBLISHED_DDL).coalesce(1),
                     f"{target}/published")


def _new_run(target: str) -> tuple[str, str]:
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return run_id, f"{target}/runs/{run_id}"


def refresh_marts(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF,
                  run_ts: dt.datetime = FUTURE_ORDERS_RUN_TS) -> DataFrame:
    """Rebuild, audit and, if clean, publish all models of the tables at ``location`` below ``target``.

    Returns the audit: one row per check with its failures and status, the
    run's folder and whether the run was published.
    """
    target = target or fresh_work_dir(spark, "warehouse")
    run_id, run_path = _new_run(target)
    report_rows = build_and_audit(spark, location, run_path, as_of, run_ts)
    published = all(r[5] == "pass" for r in report_rows)
    if published:
        _point_to(spark, target, run_id=run_id, run_path=run_path, published_at=dt.datetime.now())
    rows = [(*r, run_path, published) for r in report_rows]
    return spark.createDataFrame(rows, REFRESH_REPORT_DDL)


# What a night stores for readers, in the order of its report.
NIGHTLY_MARTS = [*CORE, "fct_revenue_daily", "fct_margin_by_category", "fct_payments_summary", "fct_customer_cohorts",
                 "dim_customers_rfm", "fct_funnel_daily", "fct_channel_attribution"]
NIGHTLY_REPORT_DDL = "table_name string, row_count bigint, published boolean"


def run_night(spark: SparkSession, location: str, target: str, as_of: dt.date | None = None) -> DataFrame:
    """Everything a night has to do at ``target`` for the tables at ``location``, as of a date (today by default, UTC).

    Extends the product and customer histories, rebuilds all models, runs every declared check and writes one pointer
    that names the histories and, only if no check fails, the new marts. Before that write readers see the night before,
    so a run that stops anywhere can simply be started again; the same input gives the same tables and no new versions.
    The run's folder also holds ``_report/freshness`` (age of each landed table; staleness stops nothing),
    ``_report/checks`` and, per failing check, the rows that break it in ``_audit``.

    Returns one row per stored table: its rows, and whether readers see them.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    run_ts = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())  # the night after that day
    run_id, run_path = _new_run(target)
    roots = {"product_history": f"{target}/histories/products", "customer_history": f"{target}/histories/customers"}
    histories = {"snapshot_products_history": history.snapshot_products_history(spark, location, roots["product_history"]),
                 "snapshot_customers_history": history.snapshot_customers_history(spark, location, roots["customer_history"])}
    landed = {t: read_raw(spark, location, t).select("_ingested_at") for t in SHOP_TABLES}
    quality.check_freshness(landed, run_ts).coalesce(1).write.parquet(f"{run_path}/_report/freshness")
    checks = build_and_audit(spark, location, run_path, as_of, run_ts)
    spark.createDataFrame(checks, quality.REPORT_SCHEMA).coalesce(1).write.parquet(f"{run_path}/_report/checks")
    clean = all(r[5] == "pass" for r in checks)
    changes = {name: history.stored_history(spark, root) for name, root in roots.items()}
    if clean:
        changes |= {"run_id": run_id, "run_path": run_path, "published_at": dt.datetime.now()}
    _point_to(spark, target, **changes)

    tables = {name: spark.read.parquet(f"{run_path}/{name}") for name in NIGHTLY_MARTS} | histories
    rows = [(name, df.count(), clean or name in histories) for name, df in tables.items()]
    return spark.createDataFrame(rows, NIGHTLY_REPORT_DDL)


def nightly_run(spark: SparkSession, location: str, target: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """``run_night`` as of the last day that the shop's extract covers."""
    return run_night(spark, location, target or fresh_work_dir(spark, "nightly"), as_of)


def published_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the currently published run, if any."""
    rows = store.read_current(spark, f"{target}/published", PUBLISHED_DDL).collect()
    return rows[0]["run_path"] if rows else None


def read_published(spark: SparkSession, target: str, model: str) -> DataFrame:
    """A model of the currently published run."""
    run = published_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no published run under {target}")
    return spark.read.parquet(f"{run}/{model}")


def published_models(spark: SparkSession, target: str, as_of: dt.date = AS_OF) -> ShopModels:
    """The model graph served from the published run's stored tables.

    Reports built on it read stored marts, so their date filters reach the
    Parquet scans instead of recomputing every model from the landed tables.
    """
    run = published_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no published run under {target}")
    m = ShopModels(spark, tables={}, as_of=as_of)
    for name in [*STAGED, *INTERMEDIATE, *CORE, *MARTS]:
        m.use(name, spark.read.parquet(f"{run}/{name}"))
    return m


def published_histories(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The product and customer histories that the last night left, by name."""
    rows = store.read_current(spark, f"{target}/published", PUBLISHED_DDL).collect()
    return {name: spark.read.parquet(rows[0][name]) for name in ("product_history", "customer_history")
            if rows and rows[0][name]}


def register_views(spark: SparkSession, target: str) -> list[str]:
    """Expose the published run's models and the histories as temporary views of their names, for ad-hoc SQL."""
    tables = published_histories(spark, target)
    run = published_run(spark, target)
    if run is not None:
        names = [*STAGED, *INTERMEDIATE, *CORE, *MARTS, "dim_customers_rfm", "dim_dates", "revenue_daily_usd"]
        tables |= {name: spark.read.parquet(f"{run}/{name}") for name in names}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
