"""Data-quality jobs: row counts per layer, key and column-rule checks, lost rows.

Constraints are reported as rows, not enforced at write time: a check returns
its violations and the caller decides whether they fail a run.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge import rules


def _counts(**frames: DataFrame) -> DataFrame:
    """One row of row counts, one column per named frame.

    Each frame is counted by its own aggregate; the one-row results are unioned
    as (name, n) and pivoted on the fixed names, so no join is needed.
    """
    names = list(frames)
    parts = [df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).cast("bigint").alias("n"))
             for name, df in frames.items()]
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy().pivot("name", names).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def staging_counts(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Rows in both staged feeds, repeats and blank rows included."""
    return _counts(total_stg_orders=stg_orders, total_stg_order_items=stg_items)


def cleaning_counts(stg_orders, clean_orders, stg_items, clean_items) -> DataFrame:
    """Staged against clean row counts for both feeds."""
    return _counts(total_stg_orders=stg_orders, total_clean_orders=clean_orders,
                   total_stg_items=stg_items, total_clean_items=clean_items)


def imputed_email_count(clean_orders: DataFrame) -> DataFrame:
    """Clean orders (not customers) whose email is the imputed placeholder."""
    return clean_orders.agg(
        F.count(F.when(F.col("email").endswith(rules.IMPUTED_EMAIL_DOMAIN), F.lit(1)))
        .cast("bigint").alias("emails_imputados"))


def model_counts(customers, products, calendar, fact) -> DataFrame:
    """Row counts of the three dimensions and the fact, NULL-key members included."""
    return _counts(total_dim_customers=customers, total_dim_products=products,
                   total_dim_date=calendar, total_fact_sales=fact)


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """NULL or repeated values of a primary key, with their number of rows."""
    return (df.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table).alias("table_name"), "key_value",
                    F.col("occurrences").cast("bigint")))


def primary_key_violations(tables: dict) -> DataFrame:
    """Key violations of every (table name -> (DataFrame, key column)) entry, unioned."""
    parts = [key_violations(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, name: str,
                parent_key: str | None = None) -> DataFrame:
    """Non-NULL child key values with no parent row, and how many child rows hold them."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    return (child.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows"))
            .join(parents, key, "left_anti")
            .select(F.lit(name).alias("constraint_name"),
                    F.col(key).cast("string").alias("key_value"),
                    F.col("orphan_rows").cast("bigint")))


def foreign_key_violations(fact, customers, products, calendar) -> DataFrame:
    """Fact keys that point to no customer, product or calendar row."""
    return reduce(DataFrame.unionByName, [
        orphan_keys(fact, customers, "customer_id", "fact_sales.customer_id"),
        orphan_keys(fact, products, "product_id", "fact_sales.product_id"),
        orphan_keys(fact, calendar, "date_id", "fact_sales.date_id"),
    ])


def column_rule_violations(clean_orders: DataFrame, clean_items: DataFrame,
                           not_null=rules.NOT_NULL_COLUMNS, widths=rules.COLUMN_WIDTHS) -> DataFrame:
    """One row per not-null or width rule with its count of violating rows (zeros included).

    Each table is scanned once: all rules of a table are one aggregate.
    """
    frames = {"clean_orders": clean_orders, "clean_order_items": clean_items}
    out = []
    for table, df in frames.items():
        specs = ([(c, "not_null", None) for t, c in not_null if t == table]
                 + [(c, "max_length", n) for t, c, n in widths if t == table])
        if not specs:
            continue
        exprs = [F.count(F.when(F.col(c).isNull(), 1) if rule == "not_null"
                         else F.when(F.length(c) > n, 1)).alias(f"_{i}")
                 for i, (c, rule, n) in enumerate(specs)]
        counts = df.agg(*exprs)
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.lit(rule).alias("rule"), F.lit(n).cast("int").alias("limit_value"),
                                  F.col(f"_{i}").cast("bigint").alias("violations"))
                         for i, (c, rule, n) in enumerate(specs)])
        out.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, out)


def orphan_order_items(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Clean lines whose order is not a clean order: the lines the fact loses."""
    return clean_items.join(clean_orders.select("order_id"), "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "product_name", "category", "quantity", "unit_price")


def orders_without_items(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Clean orders with no clean line: they count as orders but carry no revenue."""
    return (clean_orders.join(clean_items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "customer_id", "order_date", "status"))
