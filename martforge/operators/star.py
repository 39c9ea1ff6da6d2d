"""Star schema: customer, product and calendar dimensions around an order-line fact.

Dimensions are type 1: one row per natural key holding the attributes of the key's
latest order, whatever its status. The fact keeps every line of a clean order, at
the price paid on the line.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import date_key
from martforge.operators.latest import latest_per_key

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "city", "country",
                    "signup_date", "segment")


def dim_customers(orders: DataFrame) -> DataFrame:
    """One row per customer_id (NULL ids form one row) from the customer's latest order.

    Latest means the greatest order_date, ties to the greatest order_id as text; all
    attributes come from that single order.
    """
    latest = latest_per_key(orders, "customer_id",
                            [F.col("order_date").desc_nulls_last(), F.col("order_id").desc_nulls_last()])
    return latest.select(*CUSTOMER_COLUMNS)


def dim_products(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per product_id (NULL ids form one row) with name, category and price of its latest line.

    Only lines whose order is a clean order count. Latest means the line whose order
    has the greatest order_date, ties to the greatest order_item_id as text.
    """
    dated = items.join(orders.select("order_id", "order_date"), "order_id")
    latest = latest_per_key(dated, "product_id",
                            [F.col("order_date").desc_nulls_last(),
                             F.col("order_item_id").desc_nulls_last()])
    return latest.select("product_id", "product_name", "category", "unit_price")


def calendar_attributes(day_col: str = "full_date") -> list:
    """Year, quarter, month, English month name, day of month and English weekday name."""
    d = F.col(day_col)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
    ]


def date_span(orders: DataFrame) -> DataFrame:
    """One row: the first and last order_date (NULLs when there are no orders)."""
    return orders.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))


def date_spine(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, inclusive (no orders: no rows).

    The span is one aggregate row, exploded with ``sequence``; its size is bounded by
    the calendar, not by the data.
    """
    return date_span(orders).select(
        F.explode(F.sequence("first_date", "last_date", F.expr("interval 1 day"))).alias("full_date"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last order date, with a yyyymmdd key."""
    days = date_spine(orders)
    return days.select(date_key("full_date").alias("date_id"), "full_date", *calendar_attributes())


def line_revenue(quantity, unit_price, discount_pct) -> dict:
    """Gross, discount and net revenue of a line, each rounded on its own half away from zero.

    With g = quantity * unit_price and d = g * discount_pct / 100 computed exactly,
    gross = round(g, 2), discount = round(d, 2), net = round(g - d, 2). Net can
    therefore differ by a cent from gross minus discount. An amount too large for
    decimal(18,2) becomes NULL, so that one impossible line cannot stop a whole job.
    """
    g = F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)
    d = g * F.col(discount_pct) * F.lit(Decimal("0.01"))
    return {
        "gross_revenue": F.round(g, 2).try_cast("decimal(18,2)"),
        "discount_amount": F.round(d, 2).try_cast("decimal(18,2)"),
        "net_revenue": F.round(g - d, 2).try_cast("decimal(18,2)"),
    }


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line fact for every status: lines of clean orders with exact decimal revenue."""
    o = orders.select("order_id", "customer_id", "order_date", "discount_pct", "status")
    joined = items.join(o, "order_id")
    rev = line_revenue("quantity", "unit_price", "discount_pct")
    return joined.select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date",
        date_key("order_date").alias("date_id"),
        "quantity", "unit_price", "discount_pct",
        rev["gross_revenue"].alias("gross_revenue"),
        rev["discount_amount"].alias("discount_amount"),
        rev["net_revenue"].alias("net_revenue"),
        "status",
    )
