"""The two marts: the line-level sales mart and the customer mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge import rules
from martforge.functions import round_ratio
from martforge.operators.star import calendar_attributes


def is_valid_status(status="status", invalid=rules.INVALID_STATUSES) -> Column:
    """True for a valid sale: any status outside the invalid list (NULL counts as valid)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(~s.isin(*invalid), F.lit(True))


def valid_sale_flag(status="status", invalid=rules.INVALID_STATUSES) -> Column:
    """1 for a valid sale, 0 for a cancelled or returned one."""
    return F.when(is_valid_status(status, invalid), F.lit(1)).otherwise(F.lit(0))


def valid_sales(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Fact lines with a valid status."""
    return fact.where(is_valid_status("status", invalid))


SALES_ANALYSIS_COLUMNS = (
    "order_item_id", "order_id", "order_date", "year", "quarter", "month", "month_name",
    "day_of_week_name", "customer_id", "first_name", "last_name", "email", "city", "country",
    "segment", "product_id", "product_name", "category", "quantity", "unit_price",
    "discount_pct", "gross_revenue", "discount_amount", "net_revenue", "status", "is_valid_sale",
)


def sales_analysis(fact: DataFrame, customers: DataFrame, products: DataFrame,
                   invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Line-level mart: each fact line with calendar, current customer and product attributes.

    Lines join the customer and product dimensions on their keys; NULL keys match
    nothing. Calendar attributes are derived from order_date directly: the calendar
    spans every clean order date, so a join to it would keep every line and only
    cost a shuffle. Prices are the ones paid; names, segment and location are current.
    """
    cust = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "first_name", "last_name", "email", "city", "country", "segment")
    prod = products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category")
    joined = (fact.join(cust, "customer_id").join(prod, "product_id")
              .withColumn("full_date", F.col("order_date")))
    return joined.select(
        "*", *calendar_attributes(), valid_sale_flag("status", invalid).alias("is_valid_sale")
    ).select(*SALES_ANALYSIS_COLUMNS)


def mart_lines(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """The lines of :func:`sales_analysis` for reports that need no customer or product attributes.

    Every id of the fact has its row in the dimensions, so the mart only leaves out lines without one.
    """
    return (fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .withColumn("is_valid_sale", valid_sale_flag("status", invalid)))


def publish_views(sales: DataFrame, kpis: DataFrame) -> None:
    """Expose the two marts to SQL users as ``vw_sales_analysis`` and ``vw_customer_kpis``."""
    sales.createOrReplaceTempView("vw_sales_analysis")
    kpis.createOrReplaceTempView("vw_customer_kpis")


def customer_activity(orders: DataFrame) -> DataFrame:
    """Per customer over all clean orders: order count, first and last order date."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def customer_revenue(fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Per customer over valid fact lines: net revenue and distinct valid orders with lines."""
    per_order = (valid_sales(fact, invalid).where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id").agg(F.sum("net_revenue").alias("order_net")))
    return (per_order.groupBy("customer_id")
            .agg(F.sum("order_net").alias("valid_net_revenue"),
                 F.count(F.lit(1)).alias("valid_orders")))


def customer_kpis(customers: DataFrame, orders: DataFrame, fact: DataFrame,
                  invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Customer mart: order count, first/last order, lifespan, lifetime value, AOV, frequency.

    Two populations on purpose: order count, dates and frequency cover all clean
    orders of any status, with or without lines; lifetime value and its average
    cover valid orders with lines. Each ratio is rounded once, half away from zero.
    Orders and facts are aggregated to customer grain before any join.
    """
    cust = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "first_name", "last_name", "segment", "country")
    activity = customer_activity(orders)
    revenue = customer_revenue(fact, invalid)
    j = cust.join(activity, "customer_id").join(revenue, "customer_id", "left")
    lifespan = F.datediff("last_order_date", "first_order_date")
    ltv = F.coalesce(F.col("valid_net_revenue"), F.lit(0)).cast("decimal(18,2)")
    return j.select(
        "customer_id", "first_name", "last_name", "segment", "country",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "first_order_date", "last_order_date",
        lifespan.cast("int").alias("customer_lifespan_days"),
        ltv.alias("lifetime_value"),
        round_ratio(ltv, F.col("valid_orders")).alias("avg_order_value"),
        round_ratio(F.col("total_orders") * 30, lifespan, input_scale=0).alias("purchase_frequency_monthly"),
    )
