"""Parquet logs with idempotent micro-batch writes and reads that avoid scanning the full history."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.clock import HALF_HOUR, time_buckets_between
from tickloom.session import run_concurrently
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import (
    Day,
    get_partition_path,
    read_table,
    list_partition_dates,
)

HALF_HOURS_PER_DAY = 48


def get_half_hour_bucket(time_col: Column) -> Column:
    """Return the half-hour bucket of ``time_col`` in its trade date. Other dates clamp to the first or last bucket."""
    bucket = time_buckets_between(
        F.col("trade_dt").cast("timestamp_ntz"), time_col, HALF_HOUR
    )
    return F.least(F.greatest(bucket, F.lit(0)), F.lit(HALF_HOURS_PER_DAY - 1)).cast(
        "int"
    )


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by trade date and micro-batch ID.

    Write cost scales with batch size, not table size, and a replayed batch overwrites its own partitions.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Select the log's columns from ``df`` and write them to the partitions for ``batch_id``."""
        df = df.select(
            *StructType.fromDDL(self.schema).names, F.lit(batch_id).alias("batch_id")
        )
        partition_columns = [
            name for name in ("trade_dt", "half_hour", "batch_id") if name in df.columns
        ]
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", partition_columns
        )

    def history(self) -> DataFrame:
        """Return all logged rows with their ``batch_id``."""
        return self._read(None)

    def _read(self, paths: Iterable[str] | None) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, batch_id bigint")
        return read_table(self.spark, self.path, schema, paths).select(*schema.names)


class TickLog(BatchLog):
    """A log that is also partitioned by ``half_hour``, so a batch reads only the time ranges it can affect."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ticks partitioned by the half-hour bucket of their event time."""
        super().write(
            df.withColumn("half_hour", get_half_hour_bucket(F.col("event_tm"))),
            batch_id,
        )

    def read(self, buckets_by_day: Mapping[Day, Collection[int]]) -> DataFrame:
        """Read the ticks in the given half-hour buckets, with their ``batch_id``, without listing other partitions."""
        fs = FileSystemClient(self.spark)
        buckets_by_path = {
            get_partition_path(self.path, day): buckets
            for day, buckets in buckets_by_day.items()
        }
        partitions = (
            (folder, name) for folder in buckets_by_path for name in fs.names(folder)
        )
        return self._read(
            f"{folder}/{name}"
            for folder, name in partitions
            if _parse_partition_number(name) in buckets_by_path[folder]
        )


@dataclass(frozen=True)
class KeyedLog(BatchLog):
    """A merge-on-read log in which rows from a later batch supersede all earlier rows with the same ``key``.

    Every ``compact_every`` batches, a date partition is compacted if its newer batches exceed its last snapshot in size.
    Reads of the current rows start from the last complete snapshot, so older directories can safely expire.
    """

    key: Sequence[str]
    compact_every: int = 8

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` by key. Only earlier batches are compacted, since this one may be replayed."""
        if batch_id and batch_id % self.compact_every == 0:
            run_concurrently(
                self.spark,
                lambda folder: self._compact(folder, batch_id - 1),
                self._folders(None),
            )
        super().write(df, batch_id)

    def days_of(self, batch_id: int) -> set[Day]:
        """Return the trade dates written by a batch, based on partition directory names."""
        fs = FileSystemClient(self.spark)
        days = list_partition_dates(self.spark, self.path)
        return {
            day
            for day in days
            if fs.exists(f"{get_partition_path(self.path, day)}/batch_id={batch_id}")
        }

    def current(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the latest rows per key for ``days`` (all dates by default), with their ``batch_id``."""
        snapshot_paths, batch_paths = [], []
        for partition_snapshots, partition_batches in map(
            self._parts, self._folders(days)
        ):
            snapshot_paths = snapshot_paths + partition_snapshots
            batch_paths = batch_paths + partition_batches
        return self._latest(snapshot_paths, batch_paths)

    def _folders(self, days: Iterable[Day] | None) -> list[str]:
        if "trade_dt" not in StructType.fromDDL(self.schema).names:
            return [self.path]
        return [
            get_partition_path(self.path, day)
            for day in (
                list_partition_dates(self.spark, self.path) if days is None else days
            )
        ]

    def _parts(self, folder: str) -> tuple[list[str], list[str]]:
        """Return the paths of the last complete snapshot in ``folder``, if any, and of all later batches."""
        fs = FileSystemClient(self.spark)
        all_snapshots = (
            f"{folder}/_snapshots/{name}" for name in fs.names(f"{folder}/_snapshots")
        )
        complete_snapshots = (
            path
            for path in sorted(all_snapshots, key=_parse_partition_number, reverse=True)
            if fs.exists(f"{path}/_SUCCESS")
        )
        latest_snapshot = next(complete_snapshots, None)
        snapshot_paths, snapshot_batch_id = (
            ([latest_snapshot], _parse_partition_number(latest_snapshot))
            if latest_snapshot
            else ([], -1)
        )
        return snapshot_paths, [
            f"{folder}/{name}"
            for name in fs.names(folder)
            if _parse_partition_number(name) > snapshot_batch_id
        ]

    def _latest(self, snapshot_paths: list[str], batch_paths: list[str]) -> DataFrame:
        updates = self._read(batch_paths)
        combined = updates.union(
            self.spark.read.schema(updates.schema).parquet(*snapshot_paths)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch_id"))
        )
        return (
            combined.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def _compact(self, folder: str, max_batch_id: int) -> None:
        fs, (snapshot_paths, batch_paths) = FileSystemClient(self.spark), self._parts(
            folder
        )
        batch_paths = [
            path
            for path in batch_paths
            if _parse_partition_number(path) <= max_batch_id
        ]
        if sum(map(fs.size, batch_paths)) > sum(map(fs.size, snapshot_paths)):
            self._latest(snapshot_paths, batch_paths).write.parquet(
                f"{folder}/_snapshots/through={max_batch_id}", "overwrite"
            )


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
