"""Quantile split points that range-partition the rows of skewed keys into slices of similar size.

With split points at 10:00 and 11:00, a key has five slices::

    0: before 10:00    1: at 10:00    2: in between    3: at 11:00    4: after 11:00

A position that is itself skewed, such as a million ticks with the same timestamp, appears many times
among the quantiles. Its slice gets that many salt buckets (lanes), which are filled round-robin.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.predicates import all_of
from tickloom.operators.spreading import (
    KeySizes,
    with_round_robin_salt,
    sample_union,
    sample_fraction,
)
from tickloom.session import materialize
from tickloom.settings import get_heavy_key_rows, get_shuffle_partitions

SLICE_COLUMN = "_slice"
# The number of salt buckets in a row's slice, and the row's salt. Both are null between split points.
LANES, LANE = "_lanes", "_lane"

# Slice size scales with the data so that the number of split points never exceeds this limit. At tens
# of bytes per split point, this bounds the size of the broadcast table.
MAX_SPLIT_POINTS = 200_000
# Enough slices per shuffle partition for hash partitioning to distribute them evenly.
_SLICES_PER_TASK = 32
_MIN_SLICES_OF_HEAVY_KEY = 8
# A position that fills fewer slices than this is not worth salting.
_MIN_SALT_BUCKETS = 4
# Split a key at this multiple of the heavy-key threshold even if there are few cores, as the cluster may scale up.
_MAX_UNSPLIT_MULTIPLE = 4


@dataclass(frozen=True)
class SplitPoints:
    """Split points for skewed keys.

    ``table`` has one row per split key, holding its sorted split points (fewer than ``2 ** depth``)
    and the salt bucket count of each slice.
    """

    key: Sequence[str]
    position: str
    table: DataFrame
    depth: int
    has_heavy_position: bool

    @classmethod
    def estimate(
        cls,
        dfs: Sequence[DataFrame],
        key: Sequence[str],
        position: str,
        key_sizes: KeySizes,
        num_tasks: int | None,
    ) -> SplitPoints | None:
        """Estimate split points from a small sample of positions. Return None if no key would cause a straggler."""
        spark = dfs[0].sparkSession
        if key_sizes.heaviest < _skew_threshold_rows(spark, key_sizes.total, num_tasks):
            return None

        slice_rows = _target_slice_rows(spark, key_sizes.total)
        fraction = sample_fraction(slice_rows)
        quantiles = (
            sample_union(dfs, (*key, position), fraction)
            .select(*key, _position_sort_key(position).alias("point"))
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy(*key).orderBy("point"))
            )
            .filter(F.col("rank") % round(slice_rows * fraction) == 0)
            .limit(MAX_SPLIT_POINTS)
        )
        depth = int(2 * key_sizes.heaviest / slice_rows + 1).bit_length()
        split_points = F.slice(
            F.sort_array(F.collect_list(F.struct("point", "lanes"))), 1, 2**depth - 1
        )
        salt_bucket_counts = F.expr(
            "array_append(flatten(transform(cuts, cut -> array(NULL, cut.lanes))), int(NULL))"
        )
        table = materialize(
            quantiles.groupBy(*key, "point")
            .agg(
                F.when(F.count("*") >= _MIN_SALT_BUCKETS, F.count("*").cast("int"))
                .otherwise(1)
                .alias("lanes")
            )
            .groupBy(*key)
            .agg(split_points.alias("cuts"))
            .select(
                F.struct(*key).alias("_key"),
                F.col("cuts.point").alias("_points"),
                salt_bucket_counts.alias("_widths"),
            )
        )
        return cls(
            key,
            position,
            table,
            depth,
            not table.filter(F.array_max("_widths") > 1).isEmpty(),
        )

    def slices(self) -> DataFrame:
        """Return one row per slice of each split key, with its ``SLICE_COLUMN`` and ``LANES``."""
        return self.table.select(
            "_key.*", F.posexplode("_widths").alias(SLICE_COLUMN, LANES)
        )

    def locate(self, df: DataFrame, cut_keys_only: bool = False) -> DataFrame:
        """Add ``SLICE_COLUMN`` and ``LANES`` to each row using a binary search over its key's split points."""
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"_key.{name}")) for name in self.key
        )
        joined = df.join(
            F.broadcast(self.table),
            join_condition,
            "inner" if cut_keys_only else "left",
        )
        joined = joined.withColumns(
            {"_point": _position_sort_key(self.position), "_passed": F.lit(0)}
        )
        for step in (2**power for power in reversed(range(self.depth))):
            next_index_sql = (
                f"_passed + if(get(_points, _passed + {step - 1}) < _point, {step}, 0)"
            )
            joined = joined.withColumn("_passed", F.expr(next_index_sql))
        joined = joined.withColumn(
            SLICE_COLUMN, F.expr("2 * _passed + int(get(_points, _passed) <=> _point)")
        )
        return joined.select(
            *df.columns, SLICE_COLUMN, F.get("_widths", SLICE_COLUMN).alias(LANES)
        )

    def assign_lanes(self, sliced_df: DataFrame) -> DataFrame:
        """Add the salt column ``LANE`` to the output of ``locate``."""
        if self.has_heavy_position:
            return with_round_robin_salt(sliced_df, LANES, LANE)
        return sliced_df.withColumn(LANE, F.when(F.isnotnull(LANES), 0))


def _skew_threshold_rows(
    spark: SparkSession, total_rows: float, num_tasks: int | None
) -> float:
    """Return the row count at which a key is considered skewed.

    A key is not skewed if it is smaller than an average task or, up to a cap, one core's share of all rows.
    An explicit ``num_tasks`` is meant to bound task memory, so the per-core share is then ignored.
    """
    if num_tasks:
        return max(get_heavy_key_rows(spark), total_rows / num_tasks)
    rows_per_core = min(
        total_rows / spark.sparkContext.defaultParallelism,
        _MAX_UNSPLIT_MULTIPLE * get_heavy_key_rows(spark),
    )
    return max(
        get_heavy_key_rows(spark),
        total_rows / get_shuffle_partitions(spark),
        rows_per_core,
    )


def _target_slice_rows(spark: SparkSession, total_rows: float) -> float:
    min_rows = max(1, get_heavy_key_rows(spark) / _MIN_SLICES_OF_HEAVY_KEY)
    return max(
        min_rows,
        total_rows
        / min(get_shuffle_partitions(spark) * _SLICES_PER_TASK, MAX_SPLIT_POINTS / 2),
    )


def _position_sort_key(position: str) -> Column:
    """Wrap the position column in a struct so that null compares as the smallest value."""
    return F.struct(F.col(position).alias("at"))
