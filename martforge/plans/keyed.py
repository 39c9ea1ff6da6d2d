"""A stored table whose rows are replaced key by key.

Rows are split into hash buckets of their key. Replacing a set of keys rewrites
only the buckets those keys fall in: the old rows of those buckets minus the
replaced keys, plus the new rows. New bucket versions are named in the ledger
after the write commits, so readers see complete versions only.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.ledger import Ledger


class KeyedTable:
    """Stored rows keyed by ``key_cols``, kept in ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, root: str, key_cols, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.key_cols = list(key_cols)
        self.buckets = buckets
        self.ledger = Ledger(spark, root)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.key_cols]), F.lit(self.buckets)).cast("int")

    def _paths(self) -> dict[int, str]:
        return {int(n.split("-", 1)[1]): e["path"] for n, e in self.ledger.current().items()
                if n.startswith("bucket-")}

    def read(self) -> DataFrame | None:
        """All current rows, or None before the first write."""
        paths = [p for p in self._paths().values() if p]
        return self.spark.read.parquet(*paths).drop("_bucket") if paths else None

    def replace(self, keys: DataFrame, rows: DataFrame) -> int:
        """Make the rows of ``keys`` exactly ``rows`` (keys absent from ``rows`` disappear).

        Returns the number of buckets rewritten.
        """
        keys = keys.select(*self.key_cols).distinct().withColumn("_bucket", self._bucket()).persist()
        try:
            touched = sorted(r[0] for r in keys.select("_bucket").distinct().collect())
            if not touched:
                return 0
            fresh = rows.join(keys.drop("_bucket"), self.key_cols, "left_semi").withColumn("_bucket", self._bucket())
            current = self._paths()
            old_paths = [current[b] for b in touched if current.get(b)]
            out = fresh
            if old_paths:
                old = (self.spark.read.parquet(*old_paths).withColumn("_bucket", self._bucket())
                       .join(keys.drop("_bucket"), self.key_cols, "left_anti"))
                out = old.select(*fresh.columns).unionByName(fresh)
            out = out.persist()
            present = {r[0] for r in out.select("_bucket").distinct().collect()}
            batch_dir = os.path.join(self.root, "data", uuid.uuid4().hex)
            out.repartition("_bucket").write.mode("errorifexists").partitionBy("_bucket").parquet(batch_dir)
            out.unpersist()
            self.ledger.record_many([
                (f"bucket-{b}", os.path.basename(batch_dir),
                 os.path.join(batch_dir, f"_bucket={b}") if b in present else "", 0)
                for b in touched])
            return len(touched)
        finally:
            keys.unpersist()
