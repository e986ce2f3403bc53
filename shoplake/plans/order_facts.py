"""Order and order line facts kept current from each night's newly landed rows.

Orders are stored in blocks of consecutive order ids. A block holds everything about its orders: the current rows of
the orders, their lines, payments and parcels, also those whose order hasn't landed yet, and the facts built from them.
A delivery rewrites only the blocks that it touches, most of them recent; all others stay as they are, so a night costs
what it changes and not what has been stored.

Two things reach beyond a block. A parcel's later version may name another order, so an index remembers where each parcel
lies. And an order is "new" or "repeat" by its customer's first completed order, so each block lists its customers' first
completed orders; when a customer's first one changes, the facts of that customer's other blocks are typed anew.

All folders are new for each delivery and count only once a single small record names them. A run that stops at any
moment leaves the facts as they were, and running again takes in the same delivery.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.operators.dedup import latest_per_key
from shoplake.plans.models import ShopModels
from shoplake.session import fresh_work_dir
from shoplake.sources import store
from shoplake.sources.raw import read_raw
from shoplake.sources.schemas import RAW_KEYS, raw_schema

TABLES = ("shop_orders", "order_items", "payments", "shipments")
NIGHT = "night"
RECORD_DDL = "kind string, name string, value string"
PLACES_DDL = "shipment_id bigint, order_id bigint"
FIRSTS_DDL = "customer_id bigint, first_order_ts timestamp_ntz"
ORDERS_PER_BLOCK = 1_000_000


class OrderFacts:
    """The facts stored at ``root``. ``orders_per_block`` must stay the same for one root."""

    def __init__(self, spark: SparkSession, root: str, orders_per_block: int = ORDERS_PER_BLOCK):
        self.spark, self.root, self.width = spark, root.rstrip("/"), orders_per_block
        # Folder of each (kind, block), and how many rows of each (table, night) were taken in.
        self.folders: dict[tuple[str, int], str] = {}
        self.nights: dict[tuple[str, str], int] = {}
        for r in store.read_current(spark, f"{self.root}/_record", RECORD_DDL).collect():
            if r.kind == NIGHT:
                self.nights[tuple(r.name.split())] = int(r.value)
            else:
                self.folders[r.kind, int(r.name)] = r.value

    def _block(self, column: str = "order_id") -> F.Column:
        return F.floor(F.col(column) / self.width).cast("bigint")

    def _read(self, kind: str, schema: StructType | str, blocks: Iterable[int] | None = None) -> DataFrame:
        """What is stored of ``kind`` in ``blocks``, or in all."""
        chosen = [b for k, b in self.folders if k == kind] if blocks is None else [b for b in blocks if (kind, b) in self.folders]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folders[kind, b]}/block={b}" for b in sorted(chosen)])

    def _write(self, kind: str, rows: DataFrame, blocks: Iterable[int], by: str = "order_id") -> None:
        """Write the new content of ``blocks``. It is what this object reads from now on, and others after the commit."""
        path = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        dealt = rows if "block" in rows.columns else rows.withColumn("block", self._block(by))
        dealt = dealt.where("block IS NOT NULL").repartition("block", F.pmod(F.hash(by), F.lit(8)))
        dealt.write.partitionBy("block").parquet(path)
        for block in blocks:
            self.folders.pop((kind, block), None)
        for name in store.subfolders(self.spark, path):
            if name.startswith("block="):
                self.folders[kind, int(name.removeprefix("block="))] = path

    def _blocks(self, frames: Iterable[DataFrame], column: str = "order_id") -> list[int]:
        ids = reduce(DataFrame.unionByName, [df.select(self._block(column).alias("b")) for df in frames])
        return sorted(r.b for r in ids.where("b IS NOT NULL").distinct().collect())

    def merge(self, delivered: Mapping[str, DataFrame], nights: Mapping[tuple[str, str], int] | None = None) -> None:
        """Take in landed rows, by table name. A later ``_ingested_at`` wins and copies count once, so neither the order
        of deliveries nor their repetition matters. Rows without an order id belong to no order and are left out.
        """
        rows = {t: delivered[t].where("order_id IS NOT NULL") if t in delivered else self.spark.createDataFrame([], raw_schema(t))
                for t in TABLES}
        parcels = rows["shipments"].where("shipment_id IS NOT NULL").select("shipment_id").distinct()
        parcel_blocks = self._blocks([parcels], "shipment_id")
        places = self._read("places", PLACES_DDL, parcel_blocks)
        touched = self._blocks([*rows.values(), places.join(parcels, "shipment_id", "left_semi")])
        if not touched:
            self._commit(nights)
            return

        for table in TABLES:
            known = self._read(table, raw_schema(table), touched)
            merged = known.unionByName(rows[table].select(*raw_schema(table).names))
            self._write(table, latest_per_key(merged, RAW_KEYS[table]), touched)
        landed = {t: self._read(t, raw_schema(t), touched) for t in TABLES}
        lying = landed["shipments"].select("shipment_id", "order_id").join(parcels, "shipment_id", "left_semi")
        places = places.join(parcels, "shipment_id", "left_anti").unionByName(lying)
        self._write("places", places, parcel_blocks, by="shipment_id")

        models = ShopModels(self.spark, tables=landed)
        done = F.min(F.when(F.col("is_completed"), F.col("order_ts"))).alias("first_order_ts")
        customers = models.stg_orders.groupBy(self._block().alias("block"), "customer_id").agg(done)
        self._write("customers", customers, touched, by="customer_id")
        before = self._read("firsts", FIRSTS_DDL).select("customer_id", F.to_date("first_order_ts").alias("_before"))
        firsts = self._read("customers", FIRSTS_DDL).groupBy("customer_id").agg(F.min("first_order_ts").alias("first_order_ts"))
        self._write("firsts", firsts, [b for k, b in self.folders if k == "firsts"], by="customer_id")
        firsts = self._read("firsts", FIRSTS_DDL).withColumn("first_order_date", F.to_date("first_order_ts"))
        changed = firsts.join(before, "customer_id", "left").where("NOT first_order_date <=> _before").select("customer_id")
        retyped = self._blocks_of(changed, [b for k, b in self.folders if k == "customers" and b not in set(touched)])

        models.use("customer_first_order", firsts)
        facts = models.fct_orders
        if retyped:
            typed = self._read("fct_orders", facts.schema, retyped).join(
                firsts.select("customer_id", "first_order_date"), "customer_id", "left")
            kind = F.when(F.col("order_date") == F.col("first_order_date"), "new").otherwise("repeat")
            facts = facts.unionByName(typed.withColumn("customer_order_type", kind).select(*facts.columns))
        self._write("fct_orders", facts, [*touched, *retyped])
        self._write("fct_order_items", models.fct_order_items, touched)
        self._commit(nights)

    def _blocks_of(self, customers: DataFrame, blocks: list[int]) -> list[int]:
        """Those of ``blocks`` that hold orders of ``customers``."""
        if not blocks:
            return []
        paths = [f"{self.folders['customers', b]}/block={b}" for b in blocks]
        held = self.spark.read.schema(FIRSTS_DDL).parquet(*paths).select(
            "customer_id", F.regexp_extract(F.input_file_name(), r"/block=(-?\d+)/", 1).cast("bigint").alias("b"))
        return sorted(r.b for r in held.join(customers, "customer_id", "left_semi").select("b").distinct().collect())

    def _commit(self, nights: Mapping[tuple[str, str], int] | None) -> None:
        self.nights.update(nights or {})
        rows = [(kind, str(block), path) for (kind, block), path in self.folders.items()]
        rows += [(NIGHT, " ".join(key), str(n)) for key, n in self.nights.items()]
        store.write_next(self.spark.createDataFrame(rows, RECORD_DDL).coalesce(1), f"{self.root}/_record")

    def orders(self) -> DataFrame:
        """The order fact after the last delivery."""
        return self._read("fct_orders", ShopModels(self.spark, tables=self._nothing()).fct_orders.schema)

    def order_items(self) -> DataFrame:
        """The order line fact after the last delivery."""
        return self._read("fct_order_items", ShopModels(self.spark, tables=self._nothing()).fct_order_items.schema)

    def _nothing(self) -> dict[str, DataFrame]:
        return {t: self.spark.createDataFrame([], raw_schema(t)) for t in TABLES}


def take_in_nights(facts: OrderFacts, tables: Mapping[str, DataFrame], singly: int = 2) -> None:
    """Merge every night (date of ``_ingested_at``) of ``tables`` that ``facts`` hasn't taken in, or not completely.

    The last ``singly`` nights are merged one by one, what lies before them at once, which suits a first load and a job
    that has paused.
    """
    night = F.to_date("_ingested_at").alias("night")
    counts = reduce(DataFrame.unionByName, [df.groupBy(night).count().withColumn("table", F.lit(t)) for t, df in tables.items()])
    landed = {(r.table, str(r.night)): r["count"] for r in counts.collect()}  # one entry per table and night
    due = sorted({n for (t, n), rows in landed.items() if facts.nights.get((t, n)) != rows})
    for part in [due[:-singly or None], *([n] for n in due[-singly:] if singly)]:
        if part:
            in_part = F.col("_ingested_at").cast("date").between(part[0], part[-1])
            taken = {key: n for key, n in landed.items() if part[0] <= key[1] <= part[-1]}
            facts.merge({t: df.where(in_part) for t, df in tables.items()}, taken)


def incremental_order_facts(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """The order fact at ``root`` after taking in all nights of the tables at ``location`` that are new to it."""
    facts = OrderFacts(spark, root or fresh_work_dir(spark, "order_facts"))
    take_in_nights(facts, {t: read_raw(spark, location, t) for t in TABLES})
    return facts.orders()
