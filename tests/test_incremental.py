"""Batch upserts and streaming upserts end equal to a full clean of everything staged."""

import datetime
import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from martforge.operators import cleaning, kpis, star
from martforge.streaming.marts import (
    CUSTOMER_KPIS, MONTHLY_REVENUE, StreamedMart, customer_kpis_from, monthly_revenue_from,
)
from martforge.streaming.sources import stream_order_feed, stream_order_item_feed
from tests.builders import T0, item_row, items_df, order_row, orders_df

H = datetime.timedelta(hours=1)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def order_batches():
    """Three loads: new orders, corrections (one makes a date unusable), and a late older row."""
    return [
        [order_row("1"), order_row("2", status="pending"), order_row("3"), order_row("3")],
        [order_row("2", status="cancelled", loaded_at=T0 + 2 * H), order_row("3", order_date="bad", loaded_at=T0 + 2 * H),
         order_row("4", customer_id="9", loaded_at=T0 + 2 * H), order_row(" ")],
        [order_row("2", status="completed", loaded_at=T0 + H), order_row("3", loaded_at=T0 + H),
         order_row("5", loaded_at=T0 + H, city="Zeta"), order_row("5", loaded_at=T0 + H, city="Alpha"),
         order_row("4", customer_id="7", order_date="2024-02-03", loaded_at=T0 + 3 * H)],
    ]


def write_landing(spark, folder, batches, make):
    for n, rows in enumerate(batches):
        make(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part-{n:03d}"))


def test_streamed_marts_end_equal_to_batch(spark, scratch):
    ob = order_batches()
    ib = [[item_row("1", "1", unit_price="10.00"), item_row("2", "2", unit_price="20.00")],
          [item_row("3", "4", unit_price="5.00"), item_row("4", "5", unit_price="7.00")],
          [item_row("1", "1", quantity="3", unit_price="10.00", loaded_at=T0 + H),
           item_row("4", "1", unit_price="7.00", loaded_at=T0 + H)]]
    o_land, i_land = os.path.join(scratch, "o"), os.path.join(scratch, "i")
    write_landing(spark, o_land, ob, orders_df)
    write_landing(spark, i_land, ib, items_df)
    all_o = orders_df(spark, [r for b in ob for r in b])
    all_i = items_df(spark, [r for b in ib for r in b])
    co, ci = cleaning.clean_orders(all_o), cleaning.clean_order_items(all_i)
    for spec, compute in ((MONTHLY_REVENUE, monthly_revenue_from), (CUSTOMER_KPIS, customer_kpis_from)):
        name = spec.name
        mart = StreamedMart(spark, os.path.join(scratch, name), spec, state_buckets=2)
        q = mart.start(stream_order_feed(spark, os.path.join(o_land, "*"), max_files_per_trigger=1),
                       stream_order_item_feed(spark, os.path.join(i_land, "*"), max_files_per_trigger=1),
                       os.path.join(scratch, name + "_ck"))
        q.awaitTermination()
        assert same(mart.result(), compute(co, ci))
    customers = {r["customer_id"] for r in customer_kpis_from(co, ci).collect()}
    assert "7" in customers and "9" not in customers
    monthly = kpis.monthly_revenue(star.fact_sales(ci, co)).collect()
    assert len(monthly) == 2 and sum(r["monthly_net_revenue"] for r in monthly) == sum(
        r["net_revenue"] for r in star.fact_sales(ci, co).where(F.col("status") != "cancelled").collect())
