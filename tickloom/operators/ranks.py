"""Exact order statistics for groups of any size, computed from a histogram of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.timeline import Timeline


def with_ranks(histogram_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``last_rank``, the ascending rank of each value's last occurrence, and ``group_size``.

    ``histogram_df`` must have one row per ``timeline`` key and position, with a ``count`` column.
    """
    ranked_df = timeline.reusable(
        timeline.through(histogram_df, {"last_rank": (F.sum, F.col("count"))})
    )
    ranked_df = timeline.reversed().before(
        ranked_df, {"greater": (F.sum, F.col("count"))}
    )
    return ranked_df.withColumn(
        "group_size", F.col("last_rank") + F.coalesce("greater", F.lit(0))
    ).drop("greater")


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Build an aggregate over ``with_ranks`` output that returns the value at ``rank`` (1-based, rounded up)."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value_column)))
