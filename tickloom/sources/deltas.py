"""Merge-on-read daily tables that support upserts without rewriting partitions."""

import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tickloom.operators.corrections import latest_per_key, split_by_incoming_keys
from tickloom.schema import build_schema_ddl
from tickloom.sources.files import FileSystemClient
from tickloom.sources.tables import (
    Day,
    DatePartitionedTable,
    get_partition_path,
    repartition_for_write,
    read_table,
    list_partition_dates,
)


class RecordTable(DatePartitionedTable):
    """A trade or quote table whose date partitions may contain deltas: record versions that are merged on read.

    Deltas are stored in a hidden directory within their partition. Other Parquet readers therefore see
    the partition as of its last full write, and overwriting a partition also removes its deltas.
    """

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read ``days`` (default: all), resolving each key found in a delta to its latest version."""
        deltas_by_day = {
            day: paths
            for day in (self.days() if days is None else days)
            if (paths := self._deltas(day))
        }
        if not deltas_by_day:
            return super().read(days)
        delta_paths = [path for paths in deltas_by_day.values() for path in paths]
        delta_df = read_table(
            self.spark, self.path, build_schema_ddl(self.columns), delta_paths
        )
        matched_df, unmatched_df = split_by_incoming_keys(
            super().read(deltas_by_day), delta_df
        )
        unchanged_df = super().read(
            set(self.days() if days is None else days) - deltas_by_day.keys()
        )
        return unchanged_df.unionByName(unmatched_df).unionByName(
            latest_per_key(matched_df.unionByName(delta_df))
        )

    def append(self, updates_df: DataFrame) -> set[Day]:
        """Append one delta per day, each committed by a single rename, and return the affected days. Safe to retry."""
        fs = FileSystemClient(self.spark)
        delta_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_staging/{delta_id}"
        updates_df.write.parquet(staging_dir, partitionBy="trade_dt")
        days = list_partition_dates(self.spark, staging_dir)
        for day in days:
            fs.move(
                get_partition_path(staging_dir, day),
                f"{self._delta_folder(day)}/{delta_id}",
            )
        return days

    def compact(self, days: Iterable[Day], min_deltas: int = 1) -> None:
        """Merge deltas into the base files for each of ``days`` that has at least ``min_deltas`` deltas."""
        if days_to_compact := {
            day for day in days if len(self._deltas(day)) >= min_deltas
        }:
            table = self.with_columns("tied_rows")
            table.replace_days(
                repartition_for_write(table.read(days_to_compact), days_to_compact)
            )

    def _delta_folder(self, day: Day) -> str:
        return f"{get_partition_path(self.path, day)}/_deltas"

    def _deltas(self, day: Day) -> list[str]:
        return [
            f"{self._delta_folder(day)}/{name}"
            for name in FileSystemClient(self.spark).names(self._delta_folder(day))
        ]
