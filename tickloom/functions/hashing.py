"""Row hashes and checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, it distinguishes (1, null) from (null, 1)."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def content_checksum(*columns: str, seed: int = 0) -> Column:
    """Return an aggregate checksum that is sensitive to values and duplicate counts, but not to row order."""
    return F.sum(row_hash(*columns, seed=seed).cast("decimal(20, 0)"))
