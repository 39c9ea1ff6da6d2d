"""The six KPI queries and their building blocks.

All KPIs work from the fact table. Valid means a status outside the invalid list.
Ratios are exact quotients rounded once to two places, half away from zero.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge import rules
from martforge.functions import round_ratio
from martforge.operators.marts import is_valid_status, valid_sales
from martforge.plans.storage import new_work_dir, write_parquet


def revenue_totals(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 1: gross, discount and net revenue over all lines, and net revenue of valid lines."""
    valid_net = F.when(is_valid_status("status", invalid), F.col("net_revenue")).otherwise(F.lit(0))
    return fact.agg(
        F.sum("gross_revenue").cast("decimal(38,2)").alias("total_gross_revenue"),
        F.sum("discount_amount").cast("decimal(38,2)").alias("total_discount_amount"),
        F.sum("net_revenue").cast("decimal(38,2)").alias("total_net_revenue"),
        F.sum(valid_net).cast("decimal(38,2)").alias("net_revenue_valid_orders"),
    )


def order_totals(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Net revenue per valid order that has lines."""
    return (valid_sales(fact, invalid).groupBy("order_id")
            .agg(F.sum("net_revenue").cast("decimal(38,2)").alias("order_net_revenue")))


def average_order_value(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 2: mean net revenue per valid order (per order, not per line)."""
    t = order_totals(fact, invalid).agg(F.sum("order_net_revenue").alias("s"),
                                        F.count(F.lit(1)).alias("n"))
    return t.select(round_ratio(F.col("s"), F.col("n")).alias("avg_order_value"))


def sales_volume(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 3: distinct valid orders, units sold and distinct products sold."""
    return valid_sales(fact, invalid).agg(
        F.count_distinct("order_id").cast("bigint").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.count_distinct("product_id").cast("bigint").alias("total_distinct_products_sold"),
    )


def order_statuses(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, status) pairs of the fact: one per order with lines."""
    return fact.select("order_id", "status").distinct()


def cancellation_rate(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 4: orders with lines, cancelled or returned ones, and their share in percent."""
    pairs = order_statuses(fact)
    counts = pairs.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(~is_valid_status("status", invalid), F.lit(1))).alias("cancelled_or_returned_orders"))
    return counts.select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("cancelled_or_returned_orders").cast("bigint").alias("cancelled_or_returned_orders"),
        round_ratio(F.col("cancelled_or_returned_orders") * 100, F.col("total_orders"), input_scale=0)
        .alias("cancellation_rate_pct"),
    )


def dense_rank_desc(df: DataFrame, value: str, rank_name: str, partition_by=()) -> DataFrame:
    """Dense rank of ``value`` descending, joined back to every row (NULL values get no rank).

    Ranks are computed on the distinct values only. Within groups (``partition_by``)
    a window does it. For one global ranking no single task sees all values: the
    distinct values are range-partitioned in descending order, numbered within each
    partition, and shifted by the number of values in the partitions before it, a
    running sum over one row per partition.
    """
    keys = list(partition_by)
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
        ranks = distinct.withColumn(rank_name, F.dense_rank().over(w).cast("int"))
    else:
        ranks = global_dense_rank(distinct, value, rank_name)
    return df.join(ranks, keys + [value], "left")


def global_dense_rank(distinct: DataFrame, value: str, rank_name: str) -> DataFrame:
    """1-based rank of each distinct ``value``, largest first, without a single-partition window."""
    parts = max(1, distinct.sparkSession.sparkContext.defaultParallelism)
    ranged = (distinct.repartitionByRange(parts, F.col(value).desc())
              .withColumn("_part", F.spark_partition_id()))
    # Ranks and offsets must see the same partitions, so both are taken from one stored copy.
    ranged = write_parquet(ranged, new_work_dir(distinct.sparkSession, "ranked-values"))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col(value).desc())))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(offsets.select("_part", "_offset"), "_part")
            .select(value, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_name)))


def product_totals(fact: DataFrame, products: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Valid units and net revenue per product, labelled with its current name and category.

    Aggregated per product_id first, then joined to the dimension; products missing
    from it (NULL ids) drop out.
    """
    per_product = (valid_sales(fact, invalid).groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"),
                        F.sum("net_revenue").cast("decimal(38,2)").alias("total_net_revenue")))
    prod = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name", "category")
    return per_product.join(prod, "product_id")


def product_sales(fact: DataFrame, products: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Units and net revenue of valid sales per product, with a dense rank by units."""
    ranked = dense_rank_desc(product_totals(fact, products, invalid), "total_units_sold", "sales_rank")
    return ranked.select("sales_rank", "product_id", "product_name", "category",
                         "total_units_sold", "total_net_revenue")


def top_by_rank(df: DataFrame, value: str, rank_name: str, n: int) -> DataFrame:
    """Rows whose dense rank of ``value`` descending is at most n (ties kept).

    Only the n largest distinct values are needed: a distributed top-n of the
    distinct values, small by construction, then a broadcast semi-join back.
    """
    top_values = (df.select(value).where(F.col(value).isNotNull()).distinct()
                  .orderBy(F.col(value).desc()).limit(n))
    w = Window.orderBy(F.col(value).desc())
    ranks = top_values.withColumn(rank_name, F.dense_rank().over(w).cast("int"))
    return df.join(F.broadcast(ranks), value)


def top_products(fact: DataFrame, products: DataFrame, n: int = 5,
                 invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 5: product_sales rows with sales rank n or less, ordered by rank then product id."""
    top = top_by_rank(product_totals(fact, products, invalid), "total_units_sold", "sales_rank", n)
    return (top.select("sales_rank", "product_id", "product_name", "category",
                       "total_units_sold", "total_net_revenue")
            .orderBy("sales_rank", "product_id"))


def top_products_by_category(fact: DataFrame, products: DataFrame, n: int = 5,
                             invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Best sellers within each current category: dense rank by valid units, ties kept, rank <= n.

    The rank filter lets Catalyst limit each category map-side (``WindowGroupLimit``),
    so a large category is not sorted whole in one task.
    """
    ps = product_totals(fact, products, invalid)
    w = Window.partitionBy("category").orderBy(F.col("total_units_sold").desc())
    ranked = ps.withColumn("category_rank", F.dense_rank().over(w).cast("int"))
    return (ranked.where(F.col("category_rank") <= n)
            .select("category", "category_rank", "product_id", "product_name",
                    "total_units_sold", "total_net_revenue"))


def monthly_revenue(fact: DataFrame, invalid=rules.INVALID_STATUSES, by=()) -> DataFrame:
    """Valid net revenue per sales month (text yyyy-MM), optionally per extra keys."""
    return (valid_sales(fact, invalid)
            .groupBy(*by, F.date_format("order_date", "yyyy-MM").alias("sales_month"))
            .agg(F.sum("net_revenue").cast("decimal(38,2)").alias("monthly_net_revenue")))


def running_total(df: DataFrame, value: str, name: str, order_by: str = "sales_month", by=()) -> DataFrame:
    """Running sum of ``value`` in ``order_by`` order (per ``by`` group), never reset."""
    w = Window.partitionBy(*by).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w).cast("decimal(38,2)"))


def previous_period(df: DataFrame, value: str, name: str, order_by: str = "sales_month", by=()) -> DataFrame:
    """``value`` of the previous row in ``order_by`` order (NULL on the first row of a group)."""
    w = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumn(name, F.lag(value).over(w).cast("decimal(38,2)"))


def period_growth(current, previous) -> F.Column:
    """100 * (current - previous) / previous rounded once to 2 places; NULL if previous is NULL or 0."""
    cur, prev = F.col(current), F.col(previous)
    return round_ratio((cur - prev) * 100, prev)


def growth_columns(monthly: DataFrame, by=()) -> DataFrame:
    """Running total, previous row's revenue and growth in percent over the month rows.

    The windows run over one row per month (per group), never over raw lines. Months
    without sales have no row, so the previous row may be an earlier month.
    """
    out = running_total(monthly, "monthly_net_revenue", "cumulative_net_revenue", by=by)
    out = previous_period(out, "monthly_net_revenue", "previous_month_revenue", by=by)
    return out.withColumn("mom_growth_pct", period_growth("monthly_net_revenue", "previous_month_revenue"))


def monthly_growth(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """KPI 6: valid net revenue per month with running total, previous month and growth."""
    return (growth_columns(monthly_revenue(fact, invalid))
            .select("sales_month", "monthly_net_revenue", "cumulative_net_revenue",
                    "previous_month_revenue", "mom_growth_pct")
            .orderBy("sales_month"))


def monthly_growth_by_category(fact: DataFrame, products: DataFrame,
                               invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Monthly growth computed separately per current product category.

    Lines are summed per product and month before they meet their category, so a best seller has one
    row a month in the join.
    """
    prod = products.where(F.col("product_id").isNotNull()).select("product_id", "category")
    monthly = (monthly_revenue(fact, invalid, by=("product_id",)).join(prod, "product_id")
               .groupBy("category", "sales_month")
               .agg(F.sum("monthly_net_revenue").cast("decimal(38,2)").alias("monthly_net_revenue")))
    return (growth_columns(monthly, by=("category",))
            .select("category", "sales_month", "monthly_net_revenue", "cumulative_net_revenue",
                    "previous_month_revenue", "mom_growth_pct"))
