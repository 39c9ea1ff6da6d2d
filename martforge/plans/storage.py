"""Where jobs write: a fresh folder under the cluster's shared checkpoint directory."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor sees. Only a local
    session without the setting gets a private temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="martforge-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job (not created yet)."""
    return os.path.join(shared_root(spark), "martforge", f"{label}-{uuid.uuid4().hex}")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table (replacing it) and return it read back from storage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling object wrote itself and that nothing names any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
