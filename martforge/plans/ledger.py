"""Append-only record of committed table versions.

A job writes each table version into a folder of its own and only then appends one
ledger row naming it. Readers resolve a table through the ledger, so they see the
last complete version or nothing, never a folder still being written. Nothing is
overwritten or deleted: an interrupted write leaves an unnamed folder that no
reader follows.
"""

import os
import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("seq", T.LongType()),
])


class Ledger:
    """Ledger of table versions kept under ``root/_ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.path = os.path.join(root, "_ledger")
        # Entries known to this writer: loaded once, then kept current by record().
        # One writer per table is assumed; readers in other processes read storage.
        self._current: dict[str, dict] | None = None

    def new_version_path(self, name: str, version: str) -> str:
        """A fresh folder for one attempt at writing ``name`` at ``version``."""
        return os.path.join(self.root, name, version, uuid.uuid4().hex)

    def _exists(self) -> bool:
        """Whether the ledger folder exists (checked through Hadoop's FileSystem when reachable)."""
        jvm = getattr(self.spark.sparkContext, "_jvm", None)
        if jvm is None:
            return True
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def entries(self) -> DataFrame:
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        if not self._exists():
            return empty
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def record(self, name: str, version: str, path: str, row_count: int) -> None:
        """Append one committed version (a single small file)."""
        self.record_many([(name, version, path, row_count)])

    def record_many(self, entries: list[tuple[str, str, str, int]]) -> None:
        """Append several committed versions (name, version, path, row_count) in one small file."""
        seq = time.time_ns()
        rows = [Row(name=n, version=v, path=p, row_count=int(c), seq=seq) for n, v, p, c in entries]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        if self._current is not None:
            for r in rows:
                self._current[r["name"]] = {k: r[k] for k in ("version", "path", "row_count", "seq")}

    def current(self) -> dict[str, dict]:
        """Latest committed version per table name (one small row each)."""
        if self._current is None:
            self._current = self._load()
        return dict(self._current)

    def _load(self) -> dict[str, dict]:
        latest = (self.entries().groupBy("name")
                  .agg(F.max_by(F.struct("version", "path", "row_count", "seq"), "seq").alias("v"))
                  .select("name", "v.*"))
        return {r["name"]: r.asDict() for r in latest.collect()}

    def read(self, name: str) -> DataFrame:
        """The current complete version of a table."""
        entry = self.current().get(name)
        if entry is None:
            raise KeyError(f"no committed version of {name}")
        return self.spark.read.parquet(entry["path"])
