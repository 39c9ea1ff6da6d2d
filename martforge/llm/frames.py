"""Small helpers that the text operators share."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.storage import new_work_dir, write_parquet


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name close to ``wanted`` that ``df`` does not use yet (case-insensitively)."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a text key made of their id and a hash of their text, and that key's name.

    Decisions that depend on a text alone can be joined back on this key even when ids are
    NULL or repeated: rows that share a key also share the text, and so the decision.
    """
    key = free_name(docs, "row_key")
    parts = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))
    return docs.withColumn(key, parts), key


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: later steps survive lost executors."""
    return write_parquet(df, new_work_dir(df.sparkSession, label))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Spark evaluates lambda functions element by element, and with them every expression they hold.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_groups(batches: Iterator[pd.Series], chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of Arrow batches in order, in groups of about ``chars`` characters; NULL becomes ''.

    A Python function that answers group by group holds the results of one group, however large
    the batches are that Spark sends. A text longer than ``chars`` is a group of its own.
    """
    for batch in batches:
        group, size = [], 0
        for text in batch:
            text = text or ""
            if group and size + len(text) > chars:
                yield group
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield group
