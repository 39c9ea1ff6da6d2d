"""Streaming readers of staged feed tables."""

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import ORDER_FEED_SCHEMA, ORDER_ITEM_FEED_SCHEMA
from martforge.sources.feeds import table_path


def stream_parquet(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """Stream all files of the staged table ``name``: a folder of part files, or one file.

    A stream cannot start from a file's own path, so a single file is picked by name
    from the folder of tables.
    """
    location = table_path(tables_dir, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return stream_parquet(spark, location, schema)
    return stream_parquet(spark, tables_dir, schema, file_glob=path.getName())


def stream_order_feed(spark, folder, file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Staged order rows as a stream."""
    return stream_parquet(spark, folder, ORDER_FEED_SCHEMA, file_glob, max_files_per_trigger)


def stream_order_item_feed(spark, folder, file_glob=None, max_files_per_trigger=None) -> DataFrame:
    """Staged order-line rows as a stream."""
    return stream_parquet(spark, folder, ORDER_ITEM_FEED_SCHEMA, file_glob, max_files_per_trigger)
