"""Invariants over the sf0.01 tables: partitioning never changes results; totals agree across tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from martforge import jobs
from martforge.operators import cleaning, kpis
from martforge.plans.model import SalesModel


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioned_input_gives_identical_tables(spark, sf001):
    m = jobs.model(spark, sf001)
    shuffled = SalesModel(m.stg_orders.repartition(7), m.stg_items.repartition(5, "product_id"))
    assert same(m.fact_sales, shuffled.fact_sales)
    assert same(m.dim_customers, shuffled.dim_customers)
    assert same(m.dim_products, shuffled.dim_products)
    assert same(cleaning.order_rejects(m.stg_orders), cleaning.order_rejects(shuffled.stg_orders))


def test_reloading_a_batch_changes_nothing(spark, sf001):
    m = jobs.model(spark, sf001)
    twice = SalesModel(m.stg_orders.unionByName(m.stg_orders), m.stg_items.unionByName(m.stg_items))
    assert same(m.clean_orders, twice.clean_orders)
    assert same(m.clean_items, twice.clean_items)


def test_totals_agree_across_tables(spark, sf001):
    m = jobs.model(spark, sf001)
    totals = kpis.revenue_totals(m.fact_sales).first()
    last = kpis.monthly_growth(m.fact_sales).collect()[-1]
    assert last["cumulative_net_revenue"] == totals["net_revenue_valid_orders"]
    valid_with_customer = (m.fact_sales.where(F.col("customer_id").isNotNull()
                                              & ~F.col("status").isin("cancelled", "returned", "cancelado", "devuelto"))
                           .agg(F.sum("net_revenue")).first()[0])
    ltv = m.customer_kpis.agg(F.sum("lifetime_value")).first()[0]
    assert ltv == valid_with_customer
    worst = m.fact_sales.agg(F.max(F.abs(F.col("gross_revenue") - F.col("discount_amount")
                                         - F.col("net_revenue")))).first()[0]
    assert worst <= Decimal("0.01")
    assert m.sales_analysis.count() == m.fact_sales.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).count()
