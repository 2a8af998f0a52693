"""Read and write date-partitioned Parquet tables and catalog tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.spreading import deterministic_salt
from tickloom.schema import build_schema_ddl
from tickloom.sources.files import FileSystemClient

# Rows with a null trade date are retained; None represents their partition.
Day = date | None
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_DATES_PER_TASK = 20
_WRITERS_PER_DATE = 8


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_paths: Iterable[str] | None = None,
) -> DataFrame:
    """Read the Parquet table at ``path``. If ``partition_paths`` is given, only those partitions are listed and read.

    A missing table or partition yields no rows.
    """
    paths = list(
        filter(
            FileSystemClient(spark).exists,
            [path] if partition_paths is None else partition_paths,
        )
    )
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path)
        if paths and partition_paths is not None
        else reader
    ).parquet(*paths)


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as the catalog table ``name``, overwriting any existing one, and return the saved table."""
    df.write.saveAsTable(
        name,
        format="parquet",
        mode="overwrite",
        path=FileSystemClient(df.sparkSession).absolute(path),
    )
    return df.sparkSession.table(name)


def build_date_filter(days: Iterable[Day], column: str = "trade_dt") -> Column:
    """Build a predicate that checks whether ``column`` is in ``days``. None matches null dates."""
    days = set(days)
    predicate = F.col(column).isin(
        [F.expr(f"DATE '{day.isoformat()}'") for day in sorted(days - {None})]
    )
    return predicate | F.col(column).isNull() if None in days else predicate


def count_rows_by_date(df: DataFrame) -> dict[Day, int]:
    """Return the row count per trade date. Dates have low cardinality, so the result is safe to collect."""
    return dict(df.groupBy("trade_dt").count().collect())


def get_partition_path(path: str, day: Day, column: str = "trade_dt") -> str:
    """Return the partition path for ``day`` in the table at ``path``."""
    return f"{path}/{column}={day or _NULL_PARTITION}"


def list_partition_dates(spark: SparkSession, path: str) -> set[Day]:
    """Return the partition dates of the table at ``path``, parsed from its directory names."""
    values = (
        name.partition("=")[2]
        for name in FileSystemClient(spark).names(path)
        if "=" in name
    )
    return {
        None if value == _NULL_PARTITION else date.fromisoformat(value)
        for value in values
    }


def repartition_for_write(
    df: DataFrame, days: Collection[Day] | None = None
) -> DataFrame:
    """Rebalance ``df`` to write fewer, evenly sized files. Salting spreads a large day across multiple tasks.

    Each task writes one file per day it holds, so the shuffle is skipped if ``days`` is known to be small.
    """
    if days is not None and len(days) <= _MAX_DATES_PER_TASK:
        return df
    salted_df = df.withColumn(
        "_writer", deterministic_salt(df, F.lit(_WRITERS_PER_DATE))
    )
    return salted_df.hint("rebalance", "trade_dt", "_writer").drop("_writer")


def cluster_for_lookups(df: DataFrame) -> DataFrame:
    """Range-partition ``df`` so that each file covers a narrow symbol and time range. This costs a sampling pass."""
    return df.repartitionByRange(
        "trade_dt", "symbol", "event_tm", F.spark_partition_id()
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned tick table that supports partition-level reads and overwrites."""

    spark: SparkSession
    path: str
    columns: tuple[str, ...]
    day_column: str = "trade_dt"

    def with_columns(self, *names: str) -> DatePartitionedTable:
        """Return this table with additional columns, which read as null in partitions written without them."""
        return replace(self, columns=tuple(dict.fromkeys((*self.columns, *names))))

    def days(self) -> set[Day]:
        """Return the dates of the existing partitions."""
        return list_partition_dates(self.spark, self.path)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all). Missing partitions yield no rows."""
        partition_paths = None if days is None else self._folders(days)
        return read_table(
            self.spark, self.path, build_schema_ddl(self.columns), partition_paths
        ).select(*self.columns)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``, which may itself be read from this table.

        Files are sorted by symbol and time so that lookups can skip data using Parquet statistics.
        """
        writer = (
            df.select(*self.columns)
            .sortWithinPartitions(self.day_column, "symbol", "event_tm")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", self.day_column
        )

    def _folders(self, days: Iterable[Day]) -> list[str]:
        return sorted(
            {get_partition_path(self.path, day, self.day_column) for day in days}
        )
