"""Row hashes for comparing the contents of tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns) -> Column:
    """64-bit hash of a row that also depends on which columns are NULL.

    ``xxhash64`` skips NULLs, so on its own it cannot tell a value from the same
    value in the next column.
    """
    return F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
