"""Customer reports built on the customer mart, the clean orders and the fact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge import rules
from martforge.functions import round_ratio
from martforge.operators.marts import valid_sales


def new_customers_by_month(kpis: DataFrame) -> DataFrame:
    """Customers per month of their first order, with the cohort's lifetime value and orders."""
    return (kpis.groupBy(F.date_format("first_order_date", "yyyy-MM").alias("first_order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"),
                 F.sum("lifetime_value").cast("decimal(38,2)").alias("cohort_lifetime_value"),
                 F.sum("total_orders").cast("bigint").alias("cohort_orders")))


def segment_value_summary(kpis: DataFrame) -> DataFrame:
    """Customers, total and average lifetime value, and orders per segment."""
    g = kpis.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("lifetime_value").cast("decimal(38,2)").alias("total_lifetime_value"),
        F.sum("total_orders").cast("bigint").alias("total_orders"))
    return g.select("segment", "customers", "total_lifetime_value",
                    round_ratio(F.col("total_lifetime_value"), F.col("customers")).alias("avg_lifetime_value"),
                    "total_orders")


def customer_order_sequence(orders: DataFrame, fact: DataFrame,
                            invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Each customer's orders numbered by date (ties by order id), with the gap to the previous one.

    A customer with very many orders (a shared guest account) is never sorted whole
    in one task: orders are first counted per (customer, day), a window over those
    day rows gives how many orders came before each day and which day was the
    previous one, and only the orders of one customer on one day are numbered
    together.
    """
    o = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id",
                                                              "order_date", "status")
    days = o.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy("customer_id").orderBy("order_date")
    days = (days.withColumn("_before", F.coalesce(
                F.sum("_n").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_prev_day", F.lag("order_date").over(wc)))
    wd = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    seq = (o.join(days, ["customer_id", "order_date"])
           .withColumn("_within", F.row_number().over(wd)))
    gap = F.when(F.col("_within") > 1, F.lit(0)).otherwise(F.datediff("order_date", "_prev_day"))
    revenue = (valid_sales(fact, invalid).groupBy("order_id")
               .agg(F.sum("net_revenue").alias("_net")))
    return (seq.join(revenue, "order_id", "left")
            .select("customer_id", "order_id", "order_date", "status",
                    (F.col("_before") + F.col("_within")).cast("int").alias("order_seq"),
                    gap.cast("int").alias("days_since_previous"),
                    F.coalesce(F.col("_net"), F.lit(0)).cast("decimal(38,2)").alias("order_net_revenue")))


def daily_revenue_calendar(calendar: DataFrame, fact: DataFrame,
                           invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Total and valid net revenue and orders for every calendar day, zeros on days without lines."""
    valid_net = F.when(F.coalesce(~F.col("status").isin(*invalid), F.lit(True)), F.col("net_revenue"))
    per_order = fact.groupBy("date_id", "order_id").agg(
        F.sum("net_revenue").alias("_net"), F.sum(valid_net).alias("_vnet"))
    per_day = per_order.groupBy("date_id").agg(
        F.sum("_net").alias("_net"), F.sum("_vnet").alias("_vnet"), F.count("order_id").alias("_orders"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (calendar.select("date_id", "full_date").join(per_day, "date_id", "left")
            .select("date_id", "full_date",
                    F.coalesce(F.col("_net").cast("decimal(38,2)"), zero).alias("net_revenue"),
                    F.coalesce(F.col("_vnet").cast("decimal(38,2)"), zero).alias("valid_net_revenue"),
                    F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("orders")))


def customer_days(orders: DataFrame, fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Orders and valid net revenue per customer and day with at least one order, of any status.

    Both inputs are summed to days before they meet, so a shared account has one row a day.
    """
    placed = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date")
              .agg(F.count("*").alias("orders")))
    sold = (valid_sales(fact, invalid).where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date")
            .agg(F.sum("net_revenue").alias("revenue")))
    return placed.join(sold, ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "orders", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def customer_28_day_revenue(orders: DataFrame, fact: DataFrame, invalid=rules.INVALID_STATUSES,
                            days: int = 28) -> DataFrame:
    """Each customer's orders and valid net revenue in the 28 days up to every day they ordered."""
    window = (Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1 - days, 0))
    return customer_days(orders, fact, invalid).select(
        "customer_id", "order_date", F.sum("orders").over(window).alias(f"orders_{days}_days"),
        F.sum("revenue").over(window).cast("decimal(38,2)").alias(f"revenue_{days}_days"))


def customer_retention_cohorts(orders: DataFrame, fact: DataFrame, invalid=rules.INVALID_STATUSES) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each later month."""
    month = F.year("order_date") * 12 + F.month("order_date")
    months = (customer_days(orders, fact, invalid).groupBy("customer_id", month.alias("month"))
              .agg(F.min("order_date").alias("day"), F.sum("revenue").alias("revenue")))
    own = Window.partitionBy("customer_id")
    months = months.select(
        F.date_format(F.min("day").over(own), "yyyy-MM").alias("first_order_month"),
        (F.col("month") - F.min("month").over(own)).cast("int").alias("months_since_first"), "revenue")
    cohorts = months.groupBy("first_order_month", "months_since_first").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(38,2)").alias("net_revenue"))
    everyone = F.max("active_customers").over(Window.partitionBy("first_order_month"))  # all order in month 0
    return cohorts.select("first_order_month", "months_since_first", "active_customers",
                          round_ratio(F.col("active_customers") * 100, everyone, input_scale=0).alias("retention_pct"),
                          "net_revenue")
