"""Readers of the staged feed tables (Parquet, all business columns as text)."""

import os

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import ORDER_FEED_SCHEMA, ORDER_ITEM_FEED_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """Staged order rows with the fixed 12 text columns plus ``loaded_at``."""
    return spark.read.schema(ORDER_FEED_SCHEMA).parquet(path)


def read_order_item_feed(spark: SparkSession, path: str) -> DataFrame:
    """Staged order-line rows with the fixed 7 text columns plus ``loaded_at``."""
    return spark.read.schema(ORDER_ITEM_FEED_SCHEMA).parquet(path)


def read_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both staged feeds from a folder holding ``order_feed`` and ``order_item_feed``."""
    return (read_order_feed(spark, table_path(tables_dir, "order_feed")),
            read_order_item_feed(spark, table_path(tables_dir, "order_item_feed")))
