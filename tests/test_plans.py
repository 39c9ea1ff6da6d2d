"""Physical plans stay on the JVM and scale: no Python UDFs, map-side limits, pruned scans."""

import pytest

from martforge import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_orders", "fact_sales", "customer_kpis", "monthly_growth",
                                  "sales_analysis", "top_products", "order_rejects", "customer_order_sequence"])
def test_no_python_udf(spark, sf001, name):
    m = jobs.model(spark, sf001)
    from martforge.operators import cleaning, customers, kpis
    df = {"clean_orders": m.clean_orders, "fact_sales": m.fact_sales, "customer_kpis": m.customer_kpis,
          "monthly_growth": kpis.monthly_growth(m.fact_sales), "sales_analysis": m.sales_analysis,
          "top_products": kpis.top_products(m.fact_sales, m.dim_products),
          "order_rejects": cleaning.order_rejects(m.stg_orders),
          "customer_order_sequence": customers.customer_order_sequence(m.clean_orders, m.fact_sales)}[name]
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.model(spark, sf001).clean_orders)
    assert "WindowGroupLimit" in plan and "Partial" in plan


READ_ONLY_JOBS = [
    "sales_analysis", "customer_kpis", "revenue_totals", "order_totals", "average_order_value",
    "sales_volume", "cancellation_rate", "product_sales", "top_products", "top_products_by_category",
    "monthly_growth", "monthly_growth_by_category", "executive_summary", "sliced_executive_summary",
    "sales_measures_by_group", "revenue_trend", "revenue_by_segment", "category_month_matrix",
    "units_by_product", "revenue_by_geography", "kpi_reconciliation", "customer_value_frequency",
    "customer_detail", "new_customers_by_month", "segment_value_summary", "customer_order_sequence",
    "daily_revenue_calendar", "staging_counts", "cleaning_counts", "imputed_email_count", "model_counts",
    "primary_key_violations", "foreign_key_violations", "column_rule_violations", "orphan_order_items",
    "orders_without_items", "approx_orders_by_month", "approx_customers_by_country",
    "approx_order_value_quantiles", "late_arriving_rows", "repeated_loads", "product_price_history",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cartesian_or_python_in_report_plans(spark, data_root, name):
    import os
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_reconciliation_cleans_the_feeds_once_for_all_measures(spark, sf001):
    files = jobs.kpi_reconciliation(spark, sf001).inputFiles()
    assert files and not any("order_feed" in file or "order_item_feed" in file for file in files)


@pytest.mark.parametrize("name", [
    "sales_analysis", "customer_kpis", "product_sales", "top_products", "units_by_product",
    "sales_measures_by_group", "sliced_executive_summary"])
def test_report_over_several_layers_cleans_the_feeds_once(spark, data_root, name):
    import os
    files = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert files and not any("order_feed" in file or "order_item_feed" in file for file in files)


def test_item_rejects_read_the_feed_twice_at_most(spark, sf001):
    from martforge.operators import cleaning
    files = plan_of(cleaning.order_item_rejects(jobs.model(spark, sf001).stg_items))
    assert files.split("== Initial Plan ==")[0].count("FileScan parquet") <= 2  # blank keys, and all others


def test_order_rejects_read_the_feed_twice_at_most(spark, sf001):
    from martforge.operators import cleaning
    files = plan_of(cleaning.order_rejects(jobs.model(spark, sf001).stg_orders))
    assert files.split("== Initial Plan ==")[0].count("FileScan parquet") <= 2


@pytest.mark.parametrize("name", ["clean_orders", "clean_order_items", "order_rejects", "order_item_rejects"])
def test_versions_are_dealt_out_by_key_before_they_are_sorted(spark, sf001, name):
    from martforge.operators import cleaning
    m = jobs.model(spark, sf001)
    feed = m.stg_items if "item" in name else m.stg_orders
    assert "REPARTITION_BY_COL" in plan_of(getattr(cleaning, name)(feed))
