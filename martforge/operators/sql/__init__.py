"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

``_model.sql`` rebuilds the clean tables, star schema and marts as CTEs over the
staged tables ``order_feed`` and ``order_item_feed``; each ``<query>.sql`` file is
the final SELECT of one query over those CTEs. Ratios use integer arithmetic so
they round exactly once, half away from zero, as the Spark code does.
"""

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
