"""The layered sales model, built lazily from the two staged feeds.

Each property is a DataFrame; nothing runs until an action. Layers reuse each
other, so one query plan over several layers shares the same feed scans, and
Spark reuses identical shuffles inside that plan.
"""

from functools import cached_property

from pyspark.sql import DataFrame

from martforge import rules
from martforge.operators import cleaning, marts, star


class SalesModel:
    """Clean tables, star schema and marts over staged orders and order lines."""

    def __init__(self, stg_orders: DataFrame, stg_items: DataFrame,
                 invalid=rules.INVALID_STATUSES):
        self.stg_orders = stg_orders
        self.stg_items = stg_items
        self.invalid = tuple(invalid)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.stg_orders)

    @cached_property
    def clean_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.stg_items)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.clean_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.clean_items, self.clean_orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.clean_items, self.clean_orders)

    @cached_property
    def sales_analysis(self) -> DataFrame:
        return marts.sales_analysis(self.fact_sales, self.dim_customers, self.dim_products, self.invalid)

    @cached_property
    def customer_kpis(self) -> DataFrame:
        return marts.customer_kpis(self.dim_customers, self.clean_orders, self.fact_sales, self.invalid)

    @classmethod
    def stored(cls, spark, root: str, invalid=rules.INVALID_STATUSES) -> "SalesModel":
        """A model whose layers are the tables committed under ``root`` by a rebuild.

        Reports then read stored, column-pruned Parquet instead of cleaning the feeds
        again; the marts are the stored ones too.
        """
        from martforge.plans.ledger import Ledger
        ledger = Ledger(spark, root)
        m = cls(None, None, invalid)
        current = ledger.current()
        names = {"clean_orders": "clean_orders", "clean_order_items": "clean_items",
                 "dim_customers": "dim_customers", "dim_products": "dim_products", "dim_date": "dim_date",
                 "fact_sales": "fact_sales", "sales_analysis": "sales_analysis",
                 "customer_kpis": "customer_kpis"}
        for table, attr in names.items():
            if table not in current:
                raise KeyError(f"no committed version of {table} under {root}")
            m.__dict__[attr] = spark.read.parquet(current[table]["path"])
        return m

    def tables(self) -> dict[str, DataFrame]:
        """The eight model tables by name, in build order."""
        return {
            "clean_orders": self.clean_orders,
            "clean_order_items": self.clean_items,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
            "sales_analysis": self.sales_analysis,
            "customer_kpis": self.customer_kpis,
        }
