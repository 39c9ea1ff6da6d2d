"""Marts maintained incrementally from both feed streams.

The two feeds are read as one stream (a tagged union), so one micro-batch updates
the order state, the line state and the mart together. Per batch:

1. the order and line states are upserted (latest load wins);
2. the affected orders are the batch's orders plus the old and new orders of the
   batch's lines;
3. the affected mart keys (months, customers) are those of the affected orders,
   taken from the states both before and after the batch, so revenue that moves
   away from a key is removed there too;
4. only those keys are recomputed from the states, and only the hash buckets of
   the mart that hold them are rewritten.

The keys that a batch affects before its first state update are stored under the batch's
number. A batch that is replayed after a stop no longer finds them in the states, which may
have moved on, and takes them from there.
"""

import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge.functions import is_blank, trim_spaces
from martforge.operators import kpis, marts, star
from martforge.plans.keyed import KeyedTable
from martforge.plans.ledger import Ledger
from martforge.plans.upsert import ORDER_ITEMS, ORDERS, UpsertTable
from martforge.schemas import ORDER_FEED_SCHEMA, ORDER_ITEM_FEED_SCHEMA


def tagged_union(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One stream holding both feeds: (feed, o, i) with the row in the matching struct."""
    o_type = ORDER_FEED_SCHEMA.simpleString()
    i_type = ORDER_ITEM_FEED_SCHEMA.simpleString()
    return (orders.select(F.lit("orders").alias("feed"), F.struct(*orders.columns).alias("o"),
                          F.lit(None).cast(i_type).alias("i"))
            .unionByName(items.select(F.lit("order_items").alias("feed"),
                                      F.lit(None).cast(o_type).alias("o"),
                                      F.struct(*items.columns).alias("i"))))


@dataclass(frozen=True)
class MartSpec:
    """What a streamed mart is keyed by and how its rows are recomputed for some keys."""
    name: str
    key_cols: tuple
    # (affected order ids, orders before, orders after) -> affected mart keys
    affected: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    # (affected keys, clean orders, clean lines) -> mart rows of those keys
    compute_for: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    buckets: int = 64


class StreamedMart:
    """A mart kept current per micro-batch from streamed order and line states."""

    def __init__(self, spark: SparkSession, root: str, spec: MartSpec, state_buckets: int = 64):
        self.spark = spark
        self.spec = spec
        self.orders = UpsertTable(spark, os.path.join(root, "orders_state"), ORDERS, state_buckets)
        self.items = UpsertTable(spark, os.path.join(root, "items_state"), ORDER_ITEMS, state_buckets)
        self.pending = Ledger(spark, os.path.join(root, "old_keys"))
        self.table = KeyedTable(spark, os.path.join(root, "output"), spec.key_cols, spec.buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        o_rows = batch.where(F.col("feed") == "orders").select("o.*")
        i_rows = batch.where(F.col("feed") == "order_items").select("i.*")
        o_keys = o_rows.where(~is_blank("order_id")).select(trim_spaces("order_id").alias("order_id"))
        i_keys = (i_rows.where(~is_blank("order_item_id"))
                  .select(trim_spaces("order_item_id").alias("order_item_id")))
        i_orders = i_rows.where(~is_blank("order_id")).select(trim_spaces("order_id").alias("order_id"))
        orders_before, items_before = self.orders.clean(), self.items.clean()
        old_lines = items_before.join(i_keys.distinct(), "order_item_id", "left_semi").select("order_id")
        old_orders = o_keys.unionByName(i_orders).unionByName(old_lines).distinct()
        old_keys = self._old_keys(batch_id, self.spec.affected(old_orders, orders_before, orders_before))
        self.orders.upsert(o_rows)
        self.items.upsert(i_rows)
        self.orders.merge()  # the states are read several times from here on
        self.items.merge()
        orders_after, items_after = self.orders.clean(), self.items.clean()
        new_lines = items_after.join(i_keys.distinct(), "order_item_id", "left_semi").select("order_id")
        new_orders = o_keys.unionByName(new_lines).distinct()
        keys = old_keys.unionByName(self.spec.affected(new_orders, orders_after, orders_after)).distinct()
        self.table.replace(keys, self.spec.compute_for(keys, orders_after, items_after))

    def _old_keys(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """The keys affected before the batch first ran: stored now, or by the run that was stopped."""
        name = f"batch-{batch_id}"
        if name not in self.pending.current():
            path = self.pending.new_version_path(name, "1")
            keys.write.parquet(path)
            self.pending.record(name, "1", path, 0)
        return self.pending.read(name)

    def result(self) -> DataFrame:
        """The mart as of the last completed batch; without rows before the first one."""
        stored = self.table.read()
        if stored is not None:
            return stored
        orders, items = self.orders.clean(), self.items.clean()
        nothing = self.spec.affected(orders.select("order_id"), orders, orders).where(F.lit(False))
        return self.spec.compute_for(nothing, orders, items)

    def start(self, orders: DataFrame, items: DataFrame, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        writer = (tagged_union(orders, items).writeStream.foreachBatch(self.apply)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def _orders_of(affected_orders: DataFrame, before: DataFrame, after: DataFrame, cols) -> DataFrame:
    both = before.select("order_id", *cols).unionByName(after.select("order_id", *cols))
    return both.join(affected_orders, "order_id", "left_semi")


def _affected_months(affected_orders, before, after) -> DataFrame:
    o = _orders_of(affected_orders, before, after, ["order_date"])
    return o.select(F.date_format("order_date", "yyyy-MM").alias("sales_month")).distinct()


def _months_revenue(months: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    month_orders = (orders.withColumn("sales_month", F.date_format("order_date", "yyyy-MM"))
                    .join(months, "sales_month", "left_semi").drop("sales_month"))
    return kpis.monthly_revenue(star.fact_sales(items.join(month_orders.select("order_id"), "order_id",
                                                           "left_semi"), month_orders))


def _affected_customers(affected_orders, before, after) -> DataFrame:
    o = _orders_of(affected_orders, before, after, ["customer_id"])
    return o.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()


def _customers_kpis(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    cust_orders = orders.join(customers, "customer_id", "left_semi")
    lines = items.join(cust_orders.select("order_id"), "order_id", "left_semi")
    return customer_kpis_from(cust_orders, lines)


def monthly_revenue_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Valid net revenue per sales month from clean orders and lines."""
    return kpis.monthly_revenue(star.fact_sales(items, orders))


def customer_kpis_from(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The customer mart from clean orders and lines."""
    return marts.customer_kpis(star.dim_customers(orders), orders, star.fact_sales(items, orders))


MONTHLY_REVENUE = MartSpec("monthly_revenue", ("sales_month",), _affected_months, _months_revenue, buckets=4)
CUSTOMER_KPIS = MartSpec("customer_kpis", ("customer_id",), _affected_customers, _customers_kpis, buckets=64)
