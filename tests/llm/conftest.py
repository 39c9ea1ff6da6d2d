import os
from pathlib import Path

import pytest

# Python workers import the library too, wherever the tests are started.
os.environ["PYTHONPATH"] = os.pathsep.join(
    filter(None, [str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Writes rows as the Parquet table of a new folder and returns the folder."""
    def write(folder=None, **tables):
        folder = folder or str(tmp_path_factory.mktemp("tables"))
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write
