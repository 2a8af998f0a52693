"""Helpers for handling data skew: key size estimation, salting and repartitioning."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tickloom.operators.records import union_ticks
from tickloom.session import materialize
from tickloom.settings import (
    get_heavy_key_rows,
    get_max_broadcast_bytes,
    get_shuffle_partitions,
    get_task_rows,
)

_SAMPLES_PER_GROUP = 50
_STREAM_SALT_BUCKETS = 32
# Keys beyond this limit each hold too small a share of the rows to need salting.
_MAX_HOT_KEYS = 100_000
_BYTES_PER_FIELD = 16
# Cap on tasks per configured shuffle partition. Past it, tasks get larger and their sorts spill.
_MAX_TASKS_PER_PARTITION = 8


def sample_fraction(group_rows: float) -> float:
    """Return the sampling fraction needed to estimate a group size of ``group_rows`` within a few tens of percent."""
    return min(1.0, _SAMPLES_PER_GROUP / group_rows)


class KeySizes(NamedTuple):
    """Estimated row counts. They only guide partitioning and never affect results."""

    total: float
    heaviest: float


def sample_union(
    dfs: Sequence[DataFrame], columns: Sequence[str], fraction: float
) -> DataFrame:
    """Sample each DataFrame and union the results. Sampling before the union avoids decoding skipped rows."""
    return union_ticks(
        *(
            df.select(*columns).sample(fraction, seed=seed)
            for seed, df in enumerate(dfs, 1)
        )
    )


def estimate_key_sizes(dfs: Sequence[DataFrame], key: Sequence[str]) -> KeySizes:
    """Estimate the row counts of all ``dfs`` and of their largest key. Triggers a job that reads only the key columns."""
    fraction = sample_fraction(get_heavy_key_rows(dfs[0].sparkSession))
    sample_df = sample_union(dfs, key, fraction).select(
        F.xxhash64(*key).alias("key_hash")
    )
    top_counts = sample_df.rollup("key_hash").count().orderBy(F.desc("count")).head(2)
    return KeySizes(*([row["count"] / fraction for row in top_counts] or (0, 0)))


def sort_task_count(spark: SparkSession, num_rows: float) -> int | None:
    """Return the task count for sorting ``num_rows`` at ``get_task_rows`` rows each, or None if Spark's default suffices."""
    num_tasks = math.ceil(num_rows / get_task_rows(spark))
    num_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(num_tasks, num_partitions * _MAX_TASKS_PER_PARTITION)


def order_by_selectivity(key: Sequence[str]) -> tuple[str, ...]:
    """Move event time and symbol to the front of ``key``. Sorts are fastest when the first column decides most comparisons."""
    return tuple(sorted(key, key=lambda name: (name != "event_tm", name != "symbol")))


def deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt from 0 to ``num_buckets - 1`` that also spreads exact duplicates from different partitions.

    The salt does not depend on row order, so a retried task assigns the same values.
    """
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(
        F.hash(*hashable_columns).cast("bigint") + F.spark_partition_id(), num_buckets
    ).cast("int")


def with_round_robin_salt(
    df: DataFrame, num_buckets_column: str, salt_column: str
) -> DataFrame:
    """Add a round-robin ``salt_column`` that spreads exact duplicates even within one partition.

    Salts range from 0 up to, but excluding, the value in ``num_buckets_column``. Rows with multiple
    buckets are sorted before numbering, so a retried task assigns the same salts regardless of input order.
    """
    sort_key = F.when(F.col(num_buckets_column) > 1, F.struct(*df.columns))
    counter = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    numbered_df = df.sortWithinPartitions(F.xxhash64(sort_key), sort_key).withColumn(
        salt_column, counter
    )
    return numbered_df.withColumn(
        salt_column, F.pmod(salt_column, num_buckets_column).cast("int")
    )


def rebalance_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a stored table's rows evenly if they are skewed on ``key``.

    Duplicates compress so well that a single input split can hold arbitrarily many of them.
    """
    spark = df.sparkSession
    is_balanced = estimate_key_sizes([df], key).heaviest < get_heavy_key_rows(spark)
    return df if is_balanced else df.repartition(get_shuffle_partitions(spark))


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbered from 1 in ``index_column``. Large counts are split across tasks."""
    chunk_size = get_heavy_key_rows(df.sparkSession)
    chunks_df = df.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), F.col(count_column), F.lit(chunk_size))),
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (chunk_size - 1), F.col(count_column))
    )
    return (
        chunks_df.repartition(num_partitions, *chunks_df.columns)
        .withColumn(index_column, F.explode(indices))
        .drop("_first")
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of ``value`` in bytes."""
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(0),
        )
    payload_bytes = F.lit(0)
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(dtype, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda total, item: total + _estimate_bytes(item, dtype.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_FIELD


class LookupTable:
    """A table with few rows per ``key``, materialized once and joined to much larger DataFrames.

    The table is broadcast if its estimated size allows, which avoids shuffling the large side.
    Otherwise the join is salted, spreading each hot key across tasks according to its row count.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self.table = materialize(lookup_df)
        self._key = list(key)
        size_bytes = (
            self.table.agg(
                F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema))
            ).first()[0]
            or 0
        )
        self.is_empty = size_bytes == 0
        self.is_broadcast = size_bytes <= get_max_broadcast_bytes(
            lookup_df.sparkSession
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a batch or streaming DataFrame to the lookup table. ``how`` is inner, left, semi or anti."""
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self._key, how)
        df, lookup_df = self._with_lanes(df)
        salted_df = df.withColumn(
            "_lane", deterministic_salt(df, F.col("_lanes"))
        ).drop("_lanes")
        replicated_df = lookup_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        ).drop("_lanes")
        return salted_df.join(
            replicated_df.hint("merge"), [*self._key, "_lane"], how
        ).drop("_lane")

    def _with_lanes(self, df: DataFrame) -> list[DataFrame]:
        """Add ``_lanes``, the key's salt bucket count, to both sides. Streams cannot be sampled, so they use a fixed count."""
        sides, spark = (df, self.table), df.sparkSession
        if df.isStreaming:
            return [
                side.withColumn("_lanes", F.lit(_STREAM_SALT_BUCKETS)) for side in sides
            ]
        rows_per_bucket = get_heavy_key_rows(spark)
        key_hash = F.xxhash64(*self._key)
        fraction = sample_fraction(rows_per_bucket)
        num_buckets = F.least(
            F.ceil(F.count("*") / (fraction * rows_per_bucket)),
            F.lit(get_shuffle_partitions(spark)),
        )
        bucket_counts_df = (
            sample_union([df], self._key, fraction)
            .groupBy(key_hash.alias("_busy"))
            .agg(num_buckets.cast("int").alias("_lanes"))
        )
        hot_keys_df = F.broadcast(
            materialize(
                bucket_counts_df.filter("_lanes > 1")
                .orderBy(F.desc("_lanes"))
                .limit(_MAX_HOT_KEYS)
            )
        )
        return [
            side.join(hot_keys_df, key_hash == F.col("_busy"), "left")
            .drop("_busy")
            .fillna(1, "_lanes")
            for side in sides
        ]
