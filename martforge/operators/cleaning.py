"""Cleaning of the staged feeds into one typed row per natural key.

Steps, in this order (the order matters, see below):

1. drop rows whose key is blank;
2. keep the latest-loaded row per trimmed key; ties go to the smallest raw values
   of the other columns, in column order, binary text, NULLs last;
3. standardise text, parse dates and numbers;
4. drop the winners that are unusable (order without a date, line without an
   order id or with a non-positive quantity).

Validation runs after deduplication on purpose: when the newest version of an
order is unusable the order is dropped, and an older usable version does not
come back.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge import rules
from martforge.functions import (
    blank_to_null, default_if_blank, imputed_email, is_blank, lower_or_default, parse_day, parse_percent,
    parse_price, parse_quantity, sentence_case, trim_spaces, upper_or_null,
)
from martforge.operators.latest import has_frequent_key, latest_version
from martforge.schemas import ORDER_FEED_COLUMNS, ORDER_ITEM_FEED_COLUMNS

ORDER_RAW_COLUMNS = list(ORDER_FEED_COLUMNS) + ["loaded_at"]
ITEM_RAW_COLUMNS = list(ORDER_ITEM_FEED_COLUMNS) + ["loaded_at"]


def _load_order(key: str, columns) -> list[Column]:
    """Latest load first, then the other raw columns ascending, NULLs last; raw key last."""
    others = [c for c in columns if c != key]
    return ([F.col("loaded_at").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in others]
            + [F.col(key).asc_nulls_last()])


def drop_blank_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose keys are all non-blank (not NULL, not empty after trimming spaces)."""
    for key in keys:
        df = df.where(~is_blank(key))
    return df


def latest_order_rows(stg_orders: DataFrame, per=()) -> DataFrame:
    """Winning raw row per trimmed ``order_id`` (blank ids dropped), raw columns kept.

    ``per`` names further columns: each of their values then has a winner of its own.
    """
    keyed = drop_blank_keys(stg_orders, "order_id").withColumn("_key", trim_spaces("order_id"))
    return latest_version(keyed, "_key", _load_order("order_id", ORDER_FEED_COLUMNS), per).drop("_key")


def latest_item_rows(stg_items: DataFrame, per=()) -> DataFrame:
    """Winning raw row per trimmed ``order_item_id``, as above."""
    keyed = drop_blank_keys(stg_items, "order_item_id").withColumn("_key", trim_spaces("order_item_id"))
    return latest_version(keyed, "_key", _load_order("order_item_id", ORDER_ITEM_FEED_COLUMNS), per).drop("_key")


def standardize_orders(rows: DataFrame, keep=()) -> DataFrame:
    """Typed, standardised order columns from raw order rows (no row is dropped).

    ``keep`` names extra columns of ``rows`` to carry in front of the clean ones.
    """
    customer_id = blank_to_null("customer_id")
    email = imputed_email("email", customer_id, rules.IMPUTED_EMAIL_PREFIX, rules.IMPUTED_EMAIL_DOMAIN)
    return rows.select(
        *keep,
        trim_spaces("order_id").alias("order_id"),
        customer_id.alias("customer_id"),
        sentence_case("first_name").alias("first_name"),
        sentence_case("last_name").alias("last_name"),
        email.alias("email"),
        sentence_case("city").alias("city"),
        upper_or_null("country").alias("country"),
        parse_day("signup_date").alias("signup_date"),
        default_if_blank("segment", rules.UNKNOWN_SEGMENT).alias("segment"),
        parse_day("order_date").alias("order_date"),
        lower_or_default("status", rules.UNKNOWN_STATUS).alias("status"),
        parse_percent("discount_pct").alias("discount_pct"),
    )


def standardize_items(rows: DataFrame, keep=()) -> DataFrame:
    """Typed, standardised line columns from raw line rows (no row is dropped).

    ``keep`` names extra columns of ``rows`` to carry in front of the clean ones.
    """
    return rows.select(
        *keep,
        trim_spaces("order_item_id").alias("order_item_id"),
        blank_to_null("order_id").alias("order_id"),
        blank_to_null("product_id").alias("product_id"),
        blank_to_null("product_name").alias("product_name"),
        default_if_blank("category", rules.UNKNOWN_CATEGORY).alias("category"),
        parse_quantity("quantity").alias("quantity"),
        parse_price("unit_price").alias("unit_price"),
    )


def clean_orders(stg_orders: DataFrame) -> DataFrame:
    """One typed row per order: the latest-loaded version, dropped if its order date is unusable."""
    return standardize_orders(latest_order_rows(stg_orders)).where(F.col("order_date").isNotNull())


def clean_order_items(stg_items: DataFrame) -> DataFrame:
    """One typed row per line: the latest-loaded version, dropped without order id or positive quantity."""
    std = standardize_items(latest_item_rows(stg_items))
    return std.where(F.col("order_id").isNotNull() & (F.col("quantity") > 0))


def _rejects(stg: DataFrame, key: str, raw_columns, order_cols, winner_reason: Column,
             blank_reason: str) -> DataFrame:
    """Every staged row that cleaning does not keep, with one reason.

    Rows with a blank key are rejected outright. Of the others, the winning row of each
    key is kept, or gets ``winner_reason`` when it is unusable (not NULL); all others lost
    the latest-load rule. Rows are shuffled once. Exact copies of frequent keys are counted per
    input partition before that, so a hot group of copies is not sorted in a single task, and
    no count is larger than one input split.
    """
    blank = is_blank(key)
    keyed = stg.withColumn("_key", trim_spaces(key))
    frequent = ~blank & has_frequent_key(keyed, "_key")
    wins = F.col("_rank") == 1

    # A blank key is no key: each of its rows is ranked on its own.
    few = (keyed.where(~frequent).withColumn("_own", F.when(blank, F.monotonically_increasing_id()))
           .repartition("_key", "_own")
           .withColumn("_rank", F.row_number().over(Window.partitionBy("_key", "_own").orderBy(*order_cols)))
           .withColumn("reason", F.when(blank, F.lit(blank_reason)).when(wins, winner_reason)
                       .otherwise(F.lit("superseded")))
           .where(F.col("reason").isNotNull()).select(*raw_columns, "reason"))

    copies = (keyed.where(frequent).withColumn("_part", F.spark_partition_id())
              .groupBy("_key", "_part", *raw_columns).agg(F.count(F.lit(1)).cast("int").alias("_n")))
    superseded = F.array_repeat(F.lit("superseded"), F.col("_n") - wins.cast("int"))
    unusable = F.array_compact(F.array(F.when(wins, winner_reason)))
    many = (copies.withColumn("_rank", F.row_number().over(Window.partitionBy("_key").orderBy(*order_cols)))
            .select(*raw_columns, F.explode(F.concat(superseded, unusable)).alias("reason")))
    return few.unionByName(many)


def order_rejects(stg_orders: DataFrame) -> DataFrame:
    """Staged order rows not kept by :func:`clean_orders`, each with one reason.

    Reasons: ``blank_order_id``, ``superseded`` (another row wins its order id) and
    ``bad_order_date`` (the row wins but its order date is unusable). Rejects plus
    clean orders add up to the staged rows.
    """
    reason = F.when(parse_day("order_date").isNull(), F.lit("bad_order_date"))
    return _rejects(stg_orders, "order_id", ORDER_RAW_COLUMNS,
                    _load_order("order_id", ORDER_FEED_COLUMNS), reason, "blank_order_id")


def order_item_rejects(stg_items: DataFrame) -> DataFrame:
    """Staged line rows not kept by :func:`clean_order_items`, each with one reason.

    Reasons, checked in order: ``blank_order_item_id``, ``superseded``,
    ``blank_order_id`` (the winner has no order id) and ``nonpositive_quantity``
    (the winner's parsed quantity is 0 or less, unparseable or missing).
    """
    reason = (F.when(is_blank("order_id"), F.lit("blank_order_id"))
              .when(parse_quantity("quantity") <= 0, F.lit("nonpositive_quantity")))
    return _rejects(stg_items, "order_item_id", ITEM_RAW_COLUMNS,
                    _load_order("order_item_id", ORDER_ITEM_FEED_COLUMNS), reason,
                    "blank_order_item_id")
