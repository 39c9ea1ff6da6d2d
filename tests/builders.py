"""Small staged-feed frames built inside tests (all values are made up for the tests)."""

import datetime

from martforge.schemas import ORDER_FEED_COLUMNS, ORDER_FEED_SCHEMA, ORDER_ITEM_FEED_COLUMNS, ORDER_ITEM_FEED_SCHEMA

T0 = datetime.datetime(2024, 1, 1, 2, 0)


def order_row(order_id, customer_id="1", order_date="2024-01-10", status="completed",
              discount_pct="0", loaded_at=T0, **kw):
    base = dict(order_id=order_id, customer_id=customer_id, first_name="Ana", last_name="Diaz",
                email="ana@example.test", city="Lima", country="Peru", signup_date="2020-01-01",
                segment="Standard", order_date=order_date, status=status, discount_pct=discount_pct)
    base.update(kw)
    return tuple(base[c] for c in ORDER_FEED_COLUMNS) + (loaded_at,)


def item_row(order_item_id, order_id, product_id="p1", quantity="1", unit_price="10.00",
             loaded_at=T0, **kw):
    base = dict(order_item_id=order_item_id, order_id=order_id, product_id=product_id,
                product_name="Widget", category="Tools", quantity=quantity, unit_price=unit_price)
    base.update(kw)
    return tuple(base[c] for c in ORDER_ITEM_FEED_COLUMNS) + (loaded_at,)


def orders_df(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    return df.repartition(partitions) if partitions else df


def items_df(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, ORDER_ITEM_FEED_SCHEMA)
    return df.repartition(partitions) if partitions else df
