"""Column expressions that extract delivery metadata from landing file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path_segment(position: int) -> Column:
    return F.substring_index(F.substring_index("source_file", "/", position), "/", -1)


def delivery_date() -> Column:
    """Extract the delivery date from ``source_file``. It may differ from the record's trade date."""
    return _path_segment(3).try_cast("date")


def delivery_columns() -> list[Column]:
    """Extract ``format``, ``delivery_dt`` and ``exchange`` from ``source_file``."""
    return [
        _path_segment(2).alias("format"),
        delivery_date().alias("delivery_dt"),
        _path_segment(4).alias("exchange"),
    ]
