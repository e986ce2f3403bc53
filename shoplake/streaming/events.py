"""Continuous landing of clickstream events and live session funnels.

Both jobs read web events from a folder where new Parquet files keep arriving.
Their sinks are ``foreachBatch`` writers that put each micro-batch in its own
``batch_id=<n>`` folder with overwrite: a batch replayed after a stop (Spark
replays the last uncommitted batch with the same id and files) replaces its own
earlier attempt, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.enrich import FUNNEL_FLAGS
from shoplake.sources import store
from shoplake.sources.schemas import raw_schema

LANDED_EVENT_COLUMNS = ["event_id", "session_id", "event_ts", "event_date", "event_name", "product_id", "order_id",
                        "_ingested_at"]
LANDED_EVENTS_DDL = (
    "event_id bigint, session_id string, event_ts timestamp_ntz, event_date date, event_name string, "
    "product_id bigint, order_id bigint, _ingested_at timestamp_ntz"
)


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Web events arriving as Parquet files in ``source``, oldest files first."""
    reader = spark.readStream.schema(raw_schema("web_events"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _earliest_per_event(batch: DataFrame) -> DataFrame:
    w = Window.partitionBy("event_id").orderBy(F.col("_ingested_at").asc_nulls_last())
    return batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def land_event_batch(batch: DataFrame, batch_id: int, output: str, quarantine: str) -> None:
    """Write one micro-batch: events without a session to quarantine, new events to the output.

    An event is new when no earlier batch landed its id. Copies of one event
    share its timestamp, so earlier batches are read only in the batch's event
    months (partition pruning on ``event_month``) and only where their ids fall
    in the batch's id range: landed files are sorted by id, so Parquet row-group
    statistics skip the rest.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        (batch.where(F.col("session_id").isNull()).write.mode("overwrite")
         .parquet(f"{quarantine}/batch_id={batch_id}"))
        events = _earliest_per_event(batch.where(F.col("session_id").isNotNull())).select(
            "event_id", "session_id", "event_ts", F.to_date("event_ts").alias("event_date"),
            F.lower("event_name").alias("event_name"), "product_id", "order_id", "_ingested_at")
        events = events.withColumn("event_month", F.coalesce(F.date_format("event_ts", "yyyy-MM"), F.lit("none")))
        seen = events.agg(F.collect_set("event_month").alias("months"), F.min("event_id").alias("lo"),
                          F.max("event_id").alias("hi")).first()
        if store.path_exists(spark, output) and seen["months"]:
            earlier = (spark.read.schema(LANDED_EVENTS_DDL + ", batch_id bigint, event_month string").parquet(output)
                       .where((F.col("batch_id") < batch_id) & F.col("event_month").isin(seen["months"])
                              & F.col("event_id").between(seen["lo"], seen["hi"]))
                       .select("event_id"))
            events = events.join(earlier, "event_id", "left_anti")
        (events.sortWithinPartitions("event_id").write.mode("overwrite").partitionBy("event_month")
         .parquet(f"{output}/batch_id={batch_id}"))
    finally:
        batch.unpersist()


def ingest_web_events(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str,
                      files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start landing events from ``source`` into the append-only table at ``output``.

    Each event id lands once, with the values of its earliest-landed row; events
    without a session go to ``quarantine``. ``checkpoint`` keeps the stream's
    progress, so a restarted job resumes after the last committed batch.
    """
    stream = read_event_stream(spark, source, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: land_event_batch(df, bid, output, quarantine)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_events(spark: SparkSession, output: str) -> DataFrame:
    """The landed events table: one row per event id with a session."""
    if not store.path_exists(spark, output):
        return spark.createDataFrame([], LANDED_EVENTS_DDL)
    return (spark.read.schema(LANDED_EVENTS_DDL + ", batch_id bigint, event_month string").parquet(output)
            .select(*LANDED_EVENT_COLUMNS))


FUNNEL_UPDATE_DDL = (
    "session_id string, reached_page_view boolean, reached_product_view boolean, reached_add_to_cart boolean, "
    "reached_checkout boolean, reached_purchase boolean, event_count bigint, purchase_order_id bigint, "
    "batch_id bigint"
)


def session_funnel_updates(events: DataFrame, dedup_within: str | None = None) -> DataFrame:
    """Streaming per-session funnel state over an event stream.

    Copies of an event are dropped by id first; the aggregation's state (flags,
    count and purchased order per session) lives in the query's checkpoint, so it
    survives restarts, and a late event updates its session whenever it arrives.

    By default every event id seen stays in the deduplication state, which is
    exact whatever the delay of a copy. ``dedup_within`` (for example
    ``"30 days"``) bounds that state instead: ids are kept only that long after
    their landing time, for sources known to redeliver within that delay.
    """
    valid = events.where(F.col("session_id").isNotNull())
    if dedup_within:
        # Watermarks need a zoned timestamp; the landing time is read in the session's zone.
        unique = (valid.withColumn("_landed", F.col("_ingested_at").cast("timestamp"))
                  .withWatermark("_landed", dedup_within).dropDuplicatesWithinWatermark(["event_id"])
                  .drop("_landed"))
    else:
        unique = valid.dropDuplicates(["event_id"])
    name = F.lower("event_name")
    return unique.groupBy("session_id").agg(
        *[F.bool_or(name == stage).alias(flag) for flag, stage in FUNNEL_FLAGS],
        F.count(F.lit(1)).alias("event_count"),
        F.max(F.when(name == "purchase", F.col("order_id"))).alias("purchase_order_id"),
    )


def track_session_funnels(spark: SparkSession, source: str, updates: str, checkpoint: str,
                          files_per_batch: int | None = 1, available_now: bool = True,
                          dedup_within: str | None = None) -> StreamingQuery:
    """Start keeping session funnels current; each batch writes the sessions it changed to ``updates``."""
    agg = session_funnel_updates(read_event_stream(spark, source, files_per_batch), dedup_within)

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{updates}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_session_funnels(spark: SparkSession, sessions: DataFrame, updates: str) -> DataFrame:
    """Every current session with its latest funnel state; sessions without events get false flags and 0.

    ``sessions`` are landed session rows; the latest ``_ingested_at`` per
    session is used. The newest update per session is its state.
    """
    from shoplake.operators.dedup import latest_per_key

    current = latest_per_key(sessions, ["session_id"]).select(
        "session_id", "customer_id", F.to_date("started_at").alias("session_date"))
    if store.path_exists(spark, updates):
        state = latest_per_key(spark.read.schema(FUNNEL_UPDATE_DDL).parquet(updates), ["session_id"], "batch_id")
    else:
        state = spark.createDataFrame([], FUNNEL_UPDATE_DDL)
    joined = current.join(state.drop("batch_id"), "session_id", "left")
    return joined.select(
        "session_id", "customer_id", "session_date",
        *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag, _ in FUNNEL_FLAGS],
        F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        "purchase_order_id",
    )
