"""Dashboard measures and datasets as Spark aggregates over the sales mart.

The four measures follow the dashboard's definitions, which differ from the SQL
KPIs on purpose: they cover every status, the average is unrounded, and the
cancellation rate is a 0-1 fraction of distinct orders.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import round_ratio
from martforge.operators.kpis import top_by_rank


def measures_by(sales: DataFrame, by=()) -> DataFrame:
    """net_revenue, total_orders, avg_order_value and cancellation_rate per ``by`` group.

    Distinct orders are counted in two aggregation steps instead of with distinct
    aggregates: first one row per (group, order) with its net revenue and whether it
    is invalid, then one row per group. Both steps combine partially before their
    shuffle, so no row is duplicated and a large group is pre-aggregated map-side.
    """
    by = list(by)
    per_order = sales.groupBy(*by, "order_id").agg(
        F.sum("net_revenue").alias("_net"),
        F.max((F.col("is_valid_sale") == 0).cast("int")).alias("_bad"))
    net = F.sum("_net").cast("decimal(38,2)")
    orders = F.count("order_id")
    return per_order.groupBy(*by).agg(
        net.alias("net_revenue"),
        orders.cast("bigint").alias("total_orders"),
        F.try_divide(net.cast("double"), orders.cast("double")).alias("avg_order_value"),
        F.try_divide(F.sum("_bad").cast("double"), orders.cast("double")).alias("cancellation_rate"))


def executive_summary(sales: DataFrame) -> DataFrame:
    """The four dashboard cards over all sales lines, every status included."""
    return measures_by(sales)


def slice_sales(sales: DataFrame, segment=None, country=None, category=None, year=None,
                status=None) -> DataFrame:
    """Apply optional slicers: OR within one list, AND between lists; NULL matches nothing."""
    filters = [F.col(c).isin(*vals) for c, vals in
               (("segment", segment), ("country", country), ("category", category),
                ("year", year), ("status", status)) if vals]
    return sales.where(reduce(lambda a, b: a & b, filters)) if filters else sales


def sliced_executive_summary(sales: DataFrame, segment=None, country=None, category=None,
                             year=None, status=None) -> DataFrame:
    """Executive summary after the optional slicers."""
    return executive_summary(slice_sales(sales, segment, country, category, year, status))


def sales_measures_by_group(sales: DataFrame, by=("country", "category")) -> DataFrame:
    """The four measures per distinct combination of the grouping columns (NULL is a group)."""
    return measures_by(sales, by)


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Net revenue at year, quarter, month and day level plus a grand total (a rollup).

    Lines are summed to days first: the rollup, which copies its rows for every level, gets one row a day.
    """
    days = sales.groupBy("order_date").agg(F.sum("net_revenue").alias("net_revenue"))
    days = days.withColumns({"year": F.year("order_date"), "quarter": F.quarter("order_date"), "month": F.month("order_date")})
    r = (days.rollup("year", "quarter", "month", "order_date")
         .agg(F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"),
              F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "quarter").when(F.col("_g") == 7, "year").otherwise("all"))
    return r.select(level.alias("level"), "year", "quarter", "month", "order_date", "net_revenue")


def revenue_by_segment(sales: DataFrame) -> DataFrame:
    """Net revenue per current customer segment, every status."""
    return sales.groupBy("segment").agg(F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue"))


def category_month_matrix(sales: DataFrame, year=None) -> DataFrame:
    """Net revenue with categories in rows and months 1-12 in columns (years merged unless given).

    The pivot values are fixed, so no pass over the data is needed to find them.
    Empty cells are NULL.
    """
    rows = sales.where(F.col("year") == year) if year is not None else sales
    p = rows.groupBy("category").pivot("month", list(range(1, 13))).agg(
        F.sum("net_revenue").cast("decimal(38,2)"))
    return p.select("category", *[F.col(str(m)).alias(f"month_{m:02d}") for m in range(1, 13)])


def units_by_product(sales: DataFrame, n: int = 5) -> DataFrame:
    """Products ranked by units over every status; dense rank n or less, ties kept."""
    per = (sales.groupBy("product_id")
           .agg(F.first("product_name").alias("product_name"), F.first("category").alias("category"),
                F.sum("quantity").cast("bigint").alias("total_units")))
    top = top_by_rank(per, "total_units", "units_rank", n)
    return top.select("units_rank", "product_id", "product_name", "category", "total_units")


def revenue_by_geography(sales: DataFrame) -> DataFrame:
    """Net revenue per customer country and city, every status."""
    return (sales.groupBy("country", "city")
            .agg(F.sum("net_revenue").cast("decimal(38,2)").alias("net_revenue")))


def customer_value_frequency(kpis: DataFrame) -> DataFrame:
    """Scatter data: purchase frequency against lifetime value, one point per customer."""
    return kpis.select("customer_id", "segment", "purchase_frequency_monthly", "lifetime_value")


def customer_detail(kpis: DataFrame) -> DataFrame:
    """Customer table: name, segment, lifetime value and average order value."""
    return kpis.select("customer_id", "first_name", "last_name", "segment", "lifetime_value",
                       "avg_order_value")


def kpi_reconciliation(revenue_totals: DataFrame, cancellation: DataFrame, aov: DataFrame,
                       sales: DataFrame) -> DataFrame:
    """Compare the SQL KPIs with the dashboard measures like for like.

    Every input is a one-row aggregate. Each contributes (check_name, side, value)
    rows; the union is grouped by check name into four rows of kpi and measure
    values, compared NULL-safely.
    """
    d = "decimal(38,2)"
    per_order = sales.groupBy("order_id").agg(
        F.sum("net_revenue").alias("_net"),
        F.sum(F.when(F.col("is_valid_sale") == 1, F.col("net_revenue"))).alias("_vnet"),
        F.max((F.col("is_valid_sale") == 1).cast("int")).alias("_valid"),
        F.max((F.col("is_valid_sale") == 0).cast("int")).alias("_bad"))
    measured = per_order.agg(
        F.sum("_net").alias("m_net"), F.count("order_id").alias("m_orders"), F.sum("_bad").alias("m_bad"),
        F.sum("_vnet").alias("v_net"), F.sum("_valid").alias("v_orders"))

    def side(df, label, pairs):
        rows = F.array(*[F.struct(F.lit(n).alias("check_name"), F.lit(label).alias("side"),
                                  v.cast(d).alias("value")) for n, v in pairs])
        return df.select(F.explode(rows).alias("r")).select("r.*")

    long = reduce(DataFrame.unionByName, [
        side(revenue_totals, "kpi", [("net_revenue", F.col("total_net_revenue"))]),
        side(cancellation, "kpi", [("total_orders", F.col("total_orders")),
                                   ("cancellation_rate", F.col("cancellation_rate_pct"))]),
        side(aov, "kpi", [("aov_valid", F.col("avg_order_value"))]),
        side(measured, "measure", [
            ("net_revenue", F.col("m_net")),
            ("total_orders", F.col("m_orders")),
            ("cancellation_rate", round_ratio(F.col("m_bad") * 100, F.col("m_orders"), input_scale=0)),
            ("aov_valid", round_ratio(F.col("v_net"), F.col("v_orders")))]),
    ])
    out = long.groupBy("check_name").agg(
        F.first(F.when(F.col("side") == "kpi", F.col("value")), ignorenulls=True).alias("kpi_value"),
        F.first(F.when(F.col("side") == "measure", F.col("value")), ignorenulls=True).alias("measure_value"))
    return out.withColumn("matches", F.col("kpi_value").eqNullSafe(F.col("measure_value")))
