"""Latest row per key.

``row_number() == 1`` over a key lets Catalyst insert a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one row per key. A key that
holds a large share of the rows (a guest account, a hot product) is therefore cut
down map-side instead of being sorted whole in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREQUENT_SHARE = 0.05


def latest_per_key(df: DataFrame, keys, order_by: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (NULL keys form one group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def has_frequent_key(df: DataFrame, key: str) -> Column:
    """Whether a row of ``df`` has a key that may hold a large share of the rows; reads the keys once."""
    return F.col(key).isin(df.freqItems([key], FREQUENT_SHARE).first()[0])


def latest_version(df: DataFrame, key: str, order_by: list[Column], per=()) -> DataFrame:
    """Keep the first row per ``key`` (never NULL) and ``per`` where most keys have few rows, as versions of a record.

    Cutting such keys down before the shuffle saves little, and each task would sort its whole input for
    it. Rows are therefore dealt out by key first. Only frequent keys are cut down before the shuffle.
    """
    frequent = has_frequent_key(df, key)
    return (latest_per_key(df.where(~frequent).repartition(key, *per), [key, *per], order_by)
            .unionByName(latest_per_key(df.where(frequent), [key, *per], order_by)))
