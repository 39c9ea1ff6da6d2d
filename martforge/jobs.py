"""Runnable jobs: one function per published table or report.

Every job takes a SparkSession and the folder holding the staged tables
(``order_feed``, ``order_item_feed`` and, for file loads, ``feed_file_lines``),
reads them whole and returns a DataFrame. Jobs whose output is a stored table
write it under the session's shared checkpoint folder and return it read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import cleaning, customers, dashboard, kpis, marts, quality
from martforge.plans.model import SalesModel
from martforge.plans.storage import new_work_dir, write_parquet
from martforge.sources.feeds import read_feeds


def model(spark: SparkSession, tables_dir: str) -> SalesModel:
    """The lazy sales model over the staged feeds in ``tables_dir``."""
    return SalesModel(*read_feeds(spark, tables_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_parquet(df, new_work_dir(spark, name))


def model_on_stored_tables(spark: SparkSession, tables_dir: str) -> SalesModel:
    """The sales model over clean tables that are written first.

    Reports that join several layers read the clean tables more than once. Stored, they are
    cleaned once, and each layer reads only the columns that it needs.
    """
    m = model(spark, tables_dir)
    m.clean_orders = _stored(spark, m.clean_orders, "clean_orders")
    m.clean_items = _stored(spark, m.clean_items, "clean_order_items")
    return m


# --- cleaning ---------------------------------------------------------------

def clean_orders(spark, tables_dir):
    """Write and return the clean orders: one typed row per order, latest load wins."""
    return _stored(spark, model(spark, tables_dir).clean_orders, "clean_orders")


def clean_order_items(spark, tables_dir):
    """Write and return the clean order lines: one typed row per line, latest load wins."""
    return _stored(spark, model(spark, tables_dir).clean_items, "clean_order_items")


def order_rejects(spark, tables_dir):
    """Write and return the quarantined order rows, each with its reason."""
    stg_orders, _ = read_feeds(spark, tables_dir)
    return _stored(spark, cleaning.order_rejects(stg_orders), "order_rejects")


def order_item_rejects(spark, tables_dir):
    """Write and return the quarantined order-line rows, each with its reason."""
    _, stg_items = read_feeds(spark, tables_dir)
    return _stored(spark, cleaning.order_item_rejects(stg_items), "order_item_rejects")


# --- star schema ------------------------------------------------------------

def dim_customers(spark, tables_dir):
    """Write and return the customer dimension."""
    return _stored(spark, model(spark, tables_dir).dim_customers, "dim_customers")


def dim_products(spark, tables_dir):
    """Write and return the product dimension."""
    return _stored(spark, model(spark, tables_dir).dim_products, "dim_products")


def dim_date(spark, tables_dir):
    """Write and return the calendar dimension."""
    return _stored(spark, model(spark, tables_dir).dim_date, "dim_date")


def fact_sales(spark, tables_dir):
    """Write and return the order-line sales fact."""
    return _stored(spark, model(spark, tables_dir).fact_sales, "fact_sales")


# --- marts ------------------------------------------------------------------

def sales_analysis(spark, tables_dir):
    """The line-level sales mart, exposed as the view ``vw_sales_analysis``."""
    model_on_stored_tables(spark, tables_dir).sales_analysis.createOrReplaceTempView("vw_sales_analysis")
    return spark.table("vw_sales_analysis")


def customer_kpis(spark, tables_dir):
    """The customer mart, exposed as the view ``vw_customer_kpis``."""
    model_on_stored_tables(spark, tables_dir).customer_kpis.createOrReplaceTempView("vw_customer_kpis")
    return spark.table("vw_customer_kpis")


# --- KPIs -------------------------------------------------------------------

def revenue_totals(spark, tables_dir):
    """KPI 1: gross, discount and net revenue, and valid net revenue."""
    return kpis.revenue_totals(model(spark, tables_dir).fact_sales)


def order_totals(spark, tables_dir):
    """Net revenue per valid order with lines."""
    return kpis.order_totals(model(spark, tables_dir).fact_sales)


def average_order_value(spark, tables_dir):
    """KPI 2: average net revenue per valid order."""
    return kpis.average_order_value(model(spark, tables_dir).fact_sales)


def sales_volume(spark, tables_dir):
    """KPI 3: valid orders, units and distinct products."""
    return kpis.sales_volume(model(spark, tables_dir).fact_sales)


def cancellation_rate(spark, tables_dir):
    """KPI 4: share of orders with lines that were cancelled or returned."""
    return kpis.cancellation_rate(model(spark, tables_dir).fact_sales)


def product_sales(spark, tables_dir):
    """Valid units and revenue per product with a dense rank by units."""
    m = model_on_stored_tables(spark, tables_dir)
    return kpis.product_sales(m.fact_sales, m.dim_products)


def top_products(spark, tables_dir):
    """KPI 5: products within the top five unit ranks."""
    m = model_on_stored_tables(spark, tables_dir)
    return kpis.top_products(m.fact_sales, m.dim_products)


def top_products_by_category(spark, tables_dir):
    """Products within the top five unit ranks of their category."""
    m = model_on_stored_tables(spark, tables_dir)
    return kpis.top_products_by_category(m.fact_sales, m.dim_products)


def monthly_growth(spark, tables_dir):
    """KPI 6: monthly valid revenue with running total and month-on-month growth."""
    return kpis.monthly_growth(model(spark, tables_dir).fact_sales)


def monthly_growth_by_category(spark, tables_dir):
    """Monthly growth per current product category."""
    m = model_on_stored_tables(spark, tables_dir)
    return kpis.monthly_growth_by_category(m.fact_sales, m.dim_products)


def monthly_revenue_restatements(spark, tables_dir):
    """Monthly valid revenue as it was known at the end of every month with loads."""
    from martforge.operators.restatements import monthly_revenue_restatements as run
    return run(*read_feeds(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Every pair of products sold in one order, with how much more often than by chance."""
    from martforge.operators.baskets import products_bought_together as run
    return run(model(spark, tables_dir).fact_sales)


# --- dashboard --------------------------------------------------------------

def executive_summary(spark, tables_dir):
    """Dashboard cards over all sales lines."""
    return dashboard.executive_summary(marts.mart_lines(model(spark, tables_dir).fact_sales))


def sliced_executive_summary(spark, tables_dir, segment=None, country=None, category=None,
                             year=None, status=None):
    """Dashboard cards under optional slicers (none given: the plain summary)."""
    return dashboard.sliced_executive_summary(model_on_stored_tables(spark, tables_dir).sales_analysis,
                                              segment, country, category, year, status)


def sales_measures_by_group(spark, tables_dir, by=("country", "category")):
    """The four dashboard measures per group, country by category by default."""
    return dashboard.sales_measures_by_group(model_on_stored_tables(spark, tables_dir).sales_analysis, by)


def revenue_trend(spark, tables_dir):
    """Net revenue over the date hierarchy with subtotals."""
    return dashboard.revenue_trend(marts.mart_lines(model(spark, tables_dir).fact_sales))


def revenue_by_segment(spark, tables_dir):
    """Net revenue per current customer segment."""
    return dashboard.revenue_by_segment(model_on_stored_tables(spark, tables_dir).sales_analysis)


def category_month_matrix(spark, tables_dir, year=None):
    """Category by calendar-month revenue matrix."""
    return dashboard.category_month_matrix(model_on_stored_tables(spark, tables_dir).sales_analysis, year)


def units_by_product(spark, tables_dir):
    """Products by units over every status, top five ranks."""
    return dashboard.units_by_product(model_on_stored_tables(spark, tables_dir).sales_analysis)


def revenue_by_geography(spark, tables_dir):
    """Net revenue per customer country and city."""
    return dashboard.revenue_by_geography(model_on_stored_tables(spark, tables_dir).sales_analysis)


def kpi_reconciliation(spark, tables_dir):
    """SQL KPIs against dashboard measures, one row per check."""
    fact = _stored(spark, model(spark, tables_dir).fact_sales, "reconciled_sales")  # every measure reads it
    return dashboard.kpi_reconciliation(kpis.revenue_totals(fact), kpis.cancellation_rate(fact),
                                        kpis.average_order_value(fact), marts.mart_lines(fact))


def customer_value_frequency(spark, tables_dir):
    """Purchase frequency against lifetime value per customer."""
    return dashboard.customer_value_frequency(model_on_stored_tables(spark, tables_dir).customer_kpis)


def customer_detail(spark, tables_dir):
    """Name, segment, lifetime value and average order value per customer."""
    return dashboard.customer_detail(model_on_stored_tables(spark, tables_dir).customer_kpis)


# --- customer reports -------------------------------------------------------

def new_customers_by_month(spark, tables_dir):
    """New customers per month of first order, with cohort value."""
    return customers.new_customers_by_month(model_on_stored_tables(spark, tables_dir).customer_kpis)


def segment_value_summary(spark, tables_dir):
    """Customer value per segment."""
    return customers.segment_value_summary(model_on_stored_tables(spark, tables_dir).customer_kpis)


def customer_order_sequence(spark, tables_dir):
    """Each customer's orders in sequence with gaps and order revenue."""
    m = model_on_stored_tables(spark, tables_dir)
    return customers.customer_order_sequence(m.clean_orders, m.fact_sales)


def customer_28_day_revenue(spark, tables_dir):
    """Each customer's orders and revenue over the 28 days up to every day they ordered."""
    m = model_on_stored_tables(spark, tables_dir)
    return customers.customer_28_day_revenue(m.clean_orders, m.fact_sales)


def customer_retention_cohorts(spark, tables_dir):
    """How many customers of each first-order month order again in each later month, and what they spend."""
    m = model_on_stored_tables(spark, tables_dir)
    return customers.customer_retention_cohorts(m.clean_orders, m.fact_sales)


def daily_revenue_calendar(spark, tables_dir):
    """Revenue for every calendar day, days without sales included."""
    m = model_on_stored_tables(spark, tables_dir)
    return customers.daily_revenue_calendar(m.dim_date, m.fact_sales)


# --- quality ----------------------------------------------------------------

def staging_counts(spark, tables_dir):
    """Rows in both staged feeds."""
    return quality.staging_counts(*read_feeds(spark, tables_dir))


def cleaning_counts(spark, tables_dir):
    """Staged against clean row counts."""
    m = model(spark, tables_dir)
    return quality.cleaning_counts(m.stg_orders, m.clean_orders, m.stg_items, m.clean_items)


def imputed_email_count(spark, tables_dir):
    """Clean orders with the placeholder email."""
    return quality.imputed_email_count(model(spark, tables_dir).clean_orders)


def model_counts(spark, tables_dir):
    """Row counts of the dimensions and the fact."""
    m = model_on_stored_tables(spark, tables_dir)
    return quality.model_counts(m.dim_customers, m.dim_products, m.dim_date, m.fact_sales)


def primary_key_violations(spark, tables_dir):
    """NULL or repeated keys in the six keyed tables."""
    m = model_on_stored_tables(spark, tables_dir)
    return quality.primary_key_violations({
        "clean_orders": (m.clean_orders, "order_id"),
        "clean_order_items": (m.clean_items, "order_item_id"),
        "dim_customers": (m.dim_customers, "customer_id"),
        "dim_products": (m.dim_products, "product_id"),
        "dim_date": (m.dim_date, "date_id"),
        "fact_sales": (m.fact_sales, "order_item_id"),
    })


def foreign_key_violations(spark, tables_dir):
    """Fact keys without a dimension row."""
    m = model_on_stored_tables(spark, tables_dir)
    return quality.foreign_key_violations(m.fact_sales, m.dim_customers, m.dim_products, m.dim_date)


def column_rule_violations(spark, tables_dir):
    """Not-null and width rule counts of the clean tables."""
    m = model(spark, tables_dir)
    return quality.column_rule_violations(m.clean_orders, m.clean_items)


def orphan_order_items(spark, tables_dir):
    """Clean lines whose order is not a clean order."""
    m = model(spark, tables_dir)
    return quality.orphan_order_items(m.clean_items, m.clean_orders)


def orders_without_items(spark, tables_dir):
    """Clean orders without any clean line."""
    m = model(spark, tables_dir)
    return quality.orders_without_items(m.clean_orders, m.clean_items)


# --- sources and sinks ------------------------------------------------------

def _file_lines(spark, tables_dir):
    from martforge.sources.feeds import table_path
    return spark.read.parquet(table_path(tables_dir, "feed_file_lines"))


def load_order_csv_files(spark, tables_dir, staged_path=None, mode="append"):
    """Parse the incoming orders files, write their rows to a staged orders table, and return them.

    ``staged_path`` names an existing staged table: its rows stay with mode ``append``
    and go with ``overwrite``. Without it the rows go to a new table under the shared
    work folder.
    """
    from martforge.sources.csv_lines import order_rows, write_staged
    rows = order_rows(_file_lines(spark, tables_dir))
    staged = staged_path or new_work_dir(spark, "staged_order_feed")
    write_staged(rows, staged, mode)
    return rows if staged_path else spark.read.parquet(staged)


def load_order_item_csv_files(spark, tables_dir, staged_path=None, mode="append"):
    """Parse the incoming order-line files and write their rows to a staged lines table, as above."""
    from martforge.sources.csv_lines import order_item_rows, write_staged
    rows = order_item_rows(_file_lines(spark, tables_dir))
    staged = staged_path or new_work_dir(spark, "staged_order_item_feed")
    write_staged(rows, staged, mode)
    return rows if staged_path else spark.read.parquet(staged)


def export_customer_kpis_csv(spark, tables_dir):
    """Export the customer mart to a new CSV folder and return its rows read back."""
    from martforge.sources.mart_csv import export_csv, read_mart_csv
    path = new_work_dir(spark, "customer_kpis_csv")
    export_csv(model_on_stored_tables(spark, tables_dir).customer_kpis, path)
    return read_mart_csv(spark, path)


def load_exported_customer_kpis(spark, tables_dir):
    """Load a customer-mart CSV export (made here from the feeds) with its typed schema."""
    from martforge.sources.mart_csv import export_csv, read_mart_csv
    path = new_work_dir(spark, "customer_kpis_export")
    export_csv(model_on_stored_tables(spark, tables_dir).customer_kpis, path)
    return read_mart_csv(spark, path)


# --- rebuilds ---------------------------------------------------------------

def rebuild_star_schema(spark, tables_dir, strict=False):
    """Rebuild all eight model tables; one row per table written.

    Each input location has one output location, so a rerun replaces the earlier build.
    """
    from martforge.plans.rebuild import rebuild_star_schema as rebuild
    return rebuild(spark, *read_feeds(spark, tables_dir), _output_of(spark, tables_dir, "star_schema"), strict=strict)


def _output_of(spark, tables_dir, label):
    """The output folder that belongs to an input location."""
    import hashlib
    import os
    from martforge.plans.storage import shared_root
    tag = hashlib.sha256(os.path.abspath(tables_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_root(spark), "martforge", label, tag)


def resume_rebuild_after_stop(spark, tables_dir, strict=False):
    """Resumable rebuild into a folder fixed per input location.

    A rerun after a stop keeps every table already committed for the same feed
    contents and writes only the missing or stale ones.
    """
    from martforge.plans.rebuild import resume_rebuild
    out_root = _output_of(spark, tables_dir, "resumable_star_schema")
    return resume_rebuild(spark, *read_feeds(spark, tables_dir), out_root, strict=strict)


def refresh_model_by_file_day(spark, tables_dir):
    """Append each day's incoming files to the staged tables and bring the model up to date; control totals per day."""
    from martforge.plans.refresh import StoredModel
    from martforge.sources.csv_lines import file_day, order_item_rows, order_rows
    lines = _file_lines(spark, tables_dir).withColumn("day", file_day("file_name"))
    stored = StoredModel.build(spark, *read_feeds(spark, tables_dir), new_work_dir(spark, "refreshed_model"))
    totals = []
    for (day,) in lines.select("day").distinct().orderBy("day").collect():
        arrived = lines.where(F.col("day") == F.lit(day))
        stored.add(order_rows(arrived), order_item_rows(arrived))
        totals.append((day, *stored.control_totals()))
    return spark.createDataFrame(totals, "file_day date, " + StoredModel.CONTROL_TOTALS)


# --- approximate aggregates -------------------------------------------------

def approx_orders_by_month(spark, tables_dir):
    """Estimated distinct orders and customers per sales month."""
    from martforge.operators.approximate import approx_orders_by_month as run
    return run(model(spark, tables_dir).fact_sales)


def approx_customers_by_country(spark, tables_dir):
    """Estimated distinct customers and orders per customer country."""
    from martforge.operators.approximate import approx_customers_by_country as run
    return run(model_on_stored_tables(spark, tables_dir).sales_analysis)


def approx_order_value_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of valid order value per month."""
    from martforge.operators.approximate import approx_order_value_quantiles as run
    return run(model(spark, tables_dir).fact_sales)


# --- incremental upserts ----------------------------------------------------

def _upsert_job(spark, tables_dir, spec, staged, feed):
    from martforge.plans.upsert import UpsertTable, apply_batches
    from martforge.sources.csv_lines import feed_rows, file_day
    table = UpsertTable(spark, new_work_dir(spark, f"upsert_{feed}"), spec)
    table.upsert(staged)
    batches = feed_rows(_file_lines(spark, tables_dir), feed, keep=(file_day("file_name").alias("_day"),))
    return apply_batches(table, batches, "_day")


def upsert_order_batch(spark, tables_dir):
    """Clean orders kept current by applying each day's incoming order files as a batch."""
    from martforge.plans.upsert import ORDERS
    stg_orders, _ = read_feeds(spark, tables_dir)
    return _upsert_job(spark, tables_dir, ORDERS, stg_orders, "orders")


def upsert_order_item_batch(spark, tables_dir):
    """Clean order lines kept current by applying each day's incoming line files as a batch."""
    from martforge.plans.upsert import ORDER_ITEMS
    _, stg_items = read_feeds(spark, tables_dir)
    return _upsert_job(spark, tables_dir, ORDER_ITEMS, stg_items, "order_items")


# --- streaming --------------------------------------------------------------

def _await(query) -> None:
    query.awaitTermination()


def stream_order_feed_upsert(spark, tables_dir):
    """Stream the staged orders into a stored clean-orders table; return it once all rows are applied."""
    import os
    from martforge.plans.upsert import ORDERS, UpsertTable
    from martforge.streaming.feed_upsert import start_feed_upsert
    from martforge.schemas import ORDER_FEED_SCHEMA
    from martforge.streaming.sources import stream_table
    root = new_work_dir(spark, "stream_orders")
    table = UpsertTable(spark, os.path.join(root, "table"), ORDERS)
    rows = stream_table(spark, tables_dir, "order_feed", ORDER_FEED_SCHEMA)
    _await(start_feed_upsert(rows, table, os.path.join(root, "checkpoint")))
    return table.clean()


def stream_order_item_feed_upsert(spark, tables_dir):
    """Stream the staged lines into a stored clean-lines table; return it once all rows are applied."""
    import os
    from martforge.plans.upsert import ORDER_ITEMS, UpsertTable
    from martforge.streaming.feed_upsert import start_feed_upsert
    from martforge.schemas import ORDER_ITEM_FEED_SCHEMA
    from martforge.streaming.sources import stream_table
    root = new_work_dir(spark, "stream_items")
    table = UpsertTable(spark, os.path.join(root, "table"), ORDER_ITEMS)
    rows = stream_table(spark, tables_dir, "order_item_feed", ORDER_ITEM_FEED_SCHEMA)
    _await(start_feed_upsert(rows, table, os.path.join(root, "checkpoint")))
    return table.clean()


def _streamed_mart(spark, tables_dir, spec):
    import os
    from martforge.schemas import ORDER_FEED_SCHEMA, ORDER_ITEM_FEED_SCHEMA
    from martforge.streaming.marts import StreamedMart
    from martforge.streaming.sources import stream_table
    root = new_work_dir(spark, f"stream_{spec.name}")
    mart = StreamedMart(spark, root, spec)
    orders = stream_table(spark, tables_dir, "order_feed", ORDER_FEED_SCHEMA)
    items = stream_table(spark, tables_dir, "order_item_feed", ORDER_ITEM_FEED_SCHEMA)
    _await(mart.start(orders, items, os.path.join(root, "checkpoint")))
    return mart.result()


def stream_monthly_revenue(spark, tables_dir):
    """Valid net revenue per month maintained from both feeds read as streams."""
    from martforge.streaming.marts import MONTHLY_REVENUE
    return _streamed_mart(spark, tables_dir, MONTHLY_REVENUE)


def stream_customer_kpis(spark, tables_dir):
    """The customer mart maintained from both feeds read as streams."""
    from martforge.streaming.marts import CUSTOMER_KPIS
    return _streamed_mart(spark, tables_dir, CUSTOMER_KPIS)


# --- models -----------------------------------------------------------------

def customer_value_clusters(spark, tables_dir):
    """Customers grouped into value-frequency clusters from the customer mart."""
    from martforge.operators.models import customer_value_clusters as run
    return run(model(spark, tables_dir).customer_kpis)


def monthly_revenue_forecast(spark, tables_dir):
    """Forecast of valid net revenue for the six months after the last month with sales."""
    from martforge.operators.models import monthly_revenue_forecast as run
    return run(model(spark, tables_dir).fact_sales)


def cancellation_propensity(spark, tables_dir):
    """Cancel probability of each order from 2025-07-01 on, learned from earlier orders.

    The area under the ROC curve on the scored orders is logged and published as the
    one-row view ``cancellation_propensity_metrics`` (area_under_roc).
    """
    from martforge.operators.models import cancellation_propensity as run
    m = model(spark, tables_dir)
    scores, auc = run(m.clean_orders, m.clean_items)
    spark.createDataFrame([(auc,)], "area_under_roc double").createOrReplaceTempView(
        "cancellation_propensity_metrics")
    return scores


def repurchase_propensity(spark, tables_dir):
    """Each customer's probability of ordering again in the half year from 2025-07-01 on.

    The scores' mean squared difference from what happened is logged and published as the one-row
    view ``repurchase_propensity_metrics`` (mean_squared_difference).
    """
    from martforge.operators.repurchase import repurchase_propensity as run
    scores, error = run(model(spark, tables_dir).clean_orders)
    spark.createDataFrame([(error,)], "mean_squared_difference double").createOrReplaceTempView(
        "repurchase_propensity_metrics")
    return scores


# --- monitoring ---------------------------------------------------------------

def late_arriving_rows(spark, tables_dir):
    """Staged order rows per load day that arrived more than a week after their order date."""
    from martforge.operators.monitoring import late_arriving_rows as run
    stg_orders, _ = read_feeds(spark, tables_dir)
    return run(stg_orders)


def repeated_loads(spark, tables_dir):
    """Whole order loads that were staged again unchanged, with the load they repeat."""
    from martforge.operators.monitoring import repeated_loads as run
    stg_orders, _ = read_feeds(spark, tables_dir)
    return run(stg_orders)


def product_price_history(spark, tables_dir):
    """Each price a product sold at, with the dates it was in use."""
    from martforge.operators.monitoring import product_price_history as run
    return run(model(spark, tables_dir).fact_sales)


def price_changes_by_order_line(spark, tables_dir):
    """Each order line's price next to the price its product last sold at before."""
    from martforge.operators.monitoring import price_changes_by_order_line as run
    return run(model(spark, tables_dir).fact_sales)


def order_status_changes(spark, tables_dir):
    """Every status change of every order across its loaded versions."""
    from martforge.operators.monitoring import order_status_changes as run
    stg_orders, _ = read_feeds(spark, tables_dir)
    return run(stg_orders)
