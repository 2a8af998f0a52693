"""Union and projection helpers for mixed records, trades and quotes."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.schema import RECORD_KEY, VALUE_COLUMNS_BY_RECORD_TYPE


def union_ticks(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_formats(dfs_by_format: Mapping[str, DataFrame]) -> DataFrame:
    """Union several feeds, tagging each row with its feed name in ``format``."""
    return union_ticks(
        *(df.withColumn("format", F.lit(fmt)) for fmt, df in dfs_by_format.items())
    )


def project_records(records_df: DataFrame, rec_type: str) -> DataFrame:
    """Filter mixed records to trades or quotes and select the columns of the corresponding daily table."""
    columns = (*RECORD_KEY, "arrival_tm", *VALUE_COLUMNS_BY_RECORD_TYPE[rec_type])
    return records_df.filter(F.col("rec_type") == rec_type).select(
        *columns, F.col("trade_dt").alias("date")
    )
