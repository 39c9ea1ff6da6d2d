"""Fixed schemas of the feeds, the clean tables and the exported mart."""

from pyspark.sql import types as T

ORDER_FEED_COLUMNS = (
    "order_id", "customer_id", "first_name", "last_name", "email", "city",
    "country", "signup_date", "segment", "order_date", "status", "discount_pct",
)
ORDER_ITEM_FEED_COLUMNS = (
    "order_item_id", "order_id", "product_id", "product_name", "category",
    "quantity", "unit_price",
)


def text_schema(columns) -> T.StructType:
    """All-text schema binding CSV fields by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def staged_schema(columns) -> T.StructType:
    """Staged feed schema: the text columns plus the load time."""
    return T.StructType(text_schema(columns).fields
                        + [T.StructField("loaded_at", T.TimestampType(), True)])


ORDER_FEED_SCHEMA = staged_schema(ORDER_FEED_COLUMNS)
ORDER_ITEM_FEED_SCHEMA = staged_schema(ORDER_ITEM_FEED_COLUMNS)

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(38, 2)

CUSTOMER_KPIS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("first_order_date", T.DateType()),
    T.StructField("last_order_date", T.DateType()),
    T.StructField("customer_lifespan_days", T.IntegerType()),
    T.StructField("lifetime_value", MONEY),
    T.StructField("avg_order_value", MONEY),
    T.StructField("purchase_frequency_monthly", MONEY),
])
