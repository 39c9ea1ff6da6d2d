"""Star schema, marts and KPIs on small hand-built feeds."""

import datetime
from decimal import Decimal

import pytest

from martforge.operators import customers as reports
from martforge.operators import dashboard, kpis
from martforge.plans.model import SalesModel
from tests.builders import T0, item_row, items_df, order_row, orders_df

# Two customers' complete order history, in the layout of a hand calculation: quantity x price per line,
# the order's discount, and the expected customer mart values.
GOLDEN_ORDERS = [
    # customer, order, date, status, discount, lines
    ("13", "1160", "2023-09-07", "completed", "0", [(2, "55.0"), (2, "28.5"), (2, "34.99")]),
    ("13", "1089", "2023-09-29", "cancelled", "5", [(3, "24.99")]),
    ("13", "1039", "2024-02-13", "completed", "5", [(2, "29.99"), (1, "28.5")]),
    ("13", "1037", "2024-07-28", "pending", "5", [(2, "15.99")]),
    ("13", "1038", "2024-08-21", "completed", "", [(3, "55.0"), (1, "24.99")]),
    ("13", "1173", "2024-12-11", "completed", "5", [(1, "55.0"), (2, "15.99")]),
    ("13", "1146", "2024-12-14", "completed", "20", [(3, "24.99"), (3, "65.0")]),
    ("21", "1063", "2023-08-05", "pending", "5", [(2, "28.5")]),
    ("21", "1118", "2023-09-26", "completed", "15", [(1, "29.99")]),
    ("21", "1062", "2024-06-24", "refunded", "10", [(3, "22.0"), (3, "42.0")]),
    ("21", "1110", "2024-06-25", "completed", "20", [(3, "34.99"), (2, "99.99")]),
    ("21", "1085", "2024-07-07", "completed", "0", [(1, "65.0"), (2, "55.0"), (2, "149.0")]),
    ("21", "1061", "2024-07-16", "completed", "5", [(3, "49.99"), (1, "34.99")]),
]


def golden_model(spark):
    orders, items, n = [], [], 0
    for cust, oid, day, status, disc, lines in GOLDEN_ORDERS:
        orders.append(order_row(oid, customer_id=cust, order_date=day, status=status, discount_pct=disc))
        for qty, price in lines:
            n += 1
            items.append(item_row(str(n), oid, product_id=f"p{price}", quantity=str(qty), unit_price=price))
    return SalesModel(orders_df(spark, orders), items_df(spark, items))


def test_golden_customers(spark):
    rows = {r["customer_id"]: r for r in golden_model(spark).customer_kpis.collect()}
    c13, c21 = rows["13"], rows["21"]
    assert (c13["total_orders"], c13["customer_lifespan_days"]) == (7, 464)
    assert (c13["lifetime_value"], c13["avg_order_value"], c13["purchase_frequency_monthly"]) == (
        Decimal("840.02"), Decimal("140.00"), Decimal("0.45"))
    assert (c21["total_orders"], c21["first_order_date"], c21["last_order_date"]) == (
        6, datetime.date(2023, 8, 5), datetime.date(2024, 7, 16))
    assert (c21["lifetime_value"], c21["avg_order_value"], c21["purchase_frequency_monthly"]) == (
        Decimal("1145.11"), Decimal("190.85"), Decimal("0.52"))


def test_line_revenue_rounds_each_amount_on_its_own(spark):
    m = SalesModel(orders_df(spark, [order_row("1", discount_pct="5")]),
                   items_df(spark, [item_row("1", "1", quantity="1", unit_price="28.50")]))
    f = m.fact_sales.first()
    assert (f["gross_revenue"], f["discount_amount"], f["net_revenue"]) == (
        Decimal("28.50"), Decimal("1.43"), Decimal("27.08"))
    assert f["date_id"] == 20240110


def test_dimensions_take_latest_order_and_fact_keeps_paid_price(spark):
    orders = [order_row("1", order_date="2024-01-01", segment="Basic"),
              order_row("2", order_date="2024-03-01", segment="Premium", city=None)]
    items = [item_row("1", "1", unit_price="10.00", product_name="Old"),
             item_row("2", "2", unit_price="12.00", product_name="New Widget"),
             item_row("3", "99", unit_price="50.00")]        # orphan line: not in the fact
    m = SalesModel(orders_df(spark, orders), items_df(spark, items))
    cust = m.dim_customers.collect()
    assert len(cust) == 1 and cust[0]["segment"] == "Premium" and cust[0]["city"] is None
    prod = m.dim_products.first()
    assert (prod["product_name"], prod["unit_price"]) == ("New Widget", Decimal("12.00"))
    prices = sorted(r["unit_price"] for r in m.fact_sales.collect())
    assert prices == [Decimal("10.00"), Decimal("12.00")]
    names = {r["product_name"] for r in m.sales_analysis.collect()}
    assert names == {"New Widget"}


def test_calendar_spans_leap_day_with_english_names(spark):
    m = SalesModel(orders_df(spark, [order_row("1", order_date="2024-02-28"),
                                     order_row("2", order_date="2024-03-01")]),
                   items_df(spark, []))
    days = {r["date_id"]: r for r in m.dim_date.collect()}
    assert sorted(days) == [20240228, 20240229, 20240301]
    assert (days[20240229]["month_name"], days[20240229]["day_of_week_name"]) == ("February", "Thursday")


def test_empty_input_gives_empty_tables_and_null_sums(spark):
    m = SalesModel(orders_df(spark, []), items_df(spark, []))
    assert m.dim_date.count() == 0 and m.fact_sales.count() == 0
    totals = kpis.revenue_totals(m.fact_sales).first()
    assert totals["total_net_revenue"] is None
    rate = kpis.cancellation_rate(m.fact_sales).first()
    assert (rate["total_orders"], rate["cancelled_or_returned_orders"], rate["cancellation_rate_pct"]) == (0, 0, None)
    assert kpis.average_order_value(m.fact_sales).first()["avg_order_value"] is None
    summary = dashboard.executive_summary(m.sales_analysis).first()
    assert (summary["net_revenue"], summary["total_orders"], summary["cancellation_rate"]) == (None, 0, None)


def test_sql_kpis_and_dashboard_measures_differ_by_design(spark):
    m = SalesModel(orders_df(spark, [order_row("1", status="completed"), order_row("2", status="cancelled")]),
                   items_df(spark, [item_row("1", "1", unit_price="100.00"),
                                    item_row("2", "2", unit_price="50.00")]))
    assert kpis.average_order_value(m.fact_sales).first()[0] == Decimal("100.00")
    assert kpis.cancellation_rate(m.fact_sales).first()["cancellation_rate_pct"] == Decimal("50.00")
    s = dashboard.executive_summary(m.sales_analysis).first()
    assert (s["avg_order_value"], s["cancellation_rate"]) == (75.0, 0.5)


def test_dense_rank_ties_can_exceed_five_rows(spark):
    units = [9, 9, 8, 7, 6, 5, 4]
    orders = [order_row("1")]
    items = [item_row(str(k), "1", product_id=f"p{k}", quantity=str(u)) for k, u in enumerate(units)]
    m = SalesModel(orders_df(spark, orders), items_df(spark, items))
    top = kpis.top_products(m.fact_sales, m.dim_products).collect()
    assert [r["sales_rank"] for r in top] == [1, 1, 2, 3, 4, 5]
    assert [r["product_id"] for r in top[:2]] == ["p0", "p1"]
    ranks = sorted(r["sales_rank"] for r in kpis.product_sales(m.fact_sales, m.dim_products).collect())
    assert ranks == [1, 1, 2, 3, 4, 5, 6]
    by_cat = kpis.top_products_by_category(m.fact_sales, m.dim_products).collect()
    assert sorted(r["category_rank"] for r in by_cat) == [1, 1, 2, 3, 4, 5]


def test_month_gaps_and_zero_previous(spark):
    orders = [order_row("1", order_date="2024-01-15"), order_row("2", order_date="2024-03-15"),
              order_row("3", order_date="2024-04-15"), order_row("4", order_date="2024-05-15")]
    items = [item_row("1", "1", unit_price="100.00"), item_row("2", "2", unit_price="150.00"),
             item_row("3", "3", unit_price="0.00"), item_row("4", "4", unit_price="10.00")]
    m = SalesModel(orders_df(spark, orders), items_df(spark, items))
    rows = kpis.monthly_growth(m.fact_sales).collect()
    assert [r["sales_month"] for r in rows] == ["2024-01", "2024-03", "2024-04", "2024-05"]
    assert [r["mom_growth_pct"] for r in rows] == [None, Decimal("50.00"), Decimal("-100.00"), None]
    assert rows[-1]["cumulative_net_revenue"] == Decimal("260.00")


def test_customer_order_sequence_counts_ties_and_gaps(spark):
    orders = [order_row("b", order_date="2024-01-01"), order_row("a", order_date="2024-01-01"),
              order_row("c", order_date="2024-01-05", status="cancelled"), order_row("d", customer_id=None)]
    items = [item_row("1", "a", unit_price="5.00"), item_row("2", "c", unit_price="7.00")]
    m = SalesModel(orders_df(spark, orders, 3), items_df(spark, items))
    rows = {r["order_id"]: r for r in reports.customer_order_sequence(m.clean_orders, m.fact_sales).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert [(rows[k]["order_seq"], rows[k]["days_since_previous"]) for k in "abc"] == [(1, None), (2, 0), (3, 4)]
    assert [rows[k]["order_net_revenue"] for k in "abc"] == [Decimal("5.00"), Decimal("0.00"), Decimal("0.00")]


@pytest.mark.parametrize("slicers, orders", [({}, 2), ({"status": ["cancelled"]}, 1),
                                             ({"segment": ["Nope"]}, 0), ({"year": [2024], "country": ["PERU"]}, 2)])
def test_slicers(spark, slicers, orders):
    m = SalesModel(orders_df(spark, [order_row("1"), order_row("2", status="cancelled")]),
                   items_df(spark, [item_row("1", "1"), item_row("2", "2")]))
    assert dashboard.sliced_executive_summary(m.sales_analysis, **slicers).first()["total_orders"] == orders


def test_distributed_dense_rank_matches_a_single_window(spark):
    import random
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from martforge.operators.kpis import dense_rank_desc
    rng = random.Random(7)
    rows = [(i, rng.choice([None] + list(range(300)))) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(6)
    got = dense_rank_desc(df, "v", "r").select("id", "r")
    expected = df.select("id", F.when(F.col("v").isNotNull(),
                                      F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).alias("r"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
