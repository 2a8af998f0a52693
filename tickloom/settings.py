"""Session settings for tuning partitioning and joins. None of them affects query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HEAVY_KEY_ROWS = "spark.tickloom.heavyKeyRows"
TASK_ROWS = "spark.tickloom.taskRows"
MAX_BROADCAST_BYTES = "spark.tickloom.maxBroadcastBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_heavy_key_rows(spark: SparkSession) -> int:
    """Return the skew threshold in rows per key. Splitting a smaller key across tasks costs more time than it saves."""
    return int(spark.conf.get(HEAVY_KEY_ROWS, "1000000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target average number of rows sorted per task in a large as-of join."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep them, as they clone the session."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
