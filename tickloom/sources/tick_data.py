"""Read-only access to every pipeline stage, backed by either a live store or a snapshot."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.records import union_formats, union_ticks
from tickloom.schema import (
    ACTION_COLUMNS,
    FORMATS,
    QUOTE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TRADE_COLUMNS,
    build_schema_ddl,
)
from tickloom.sources.landing import (
    list_delivery_dates,
    write_landing_by_date,
    read_landing,
)
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table


class TickData(ABC):
    """Data source for reports, exposing lazy DataFrames with fixed schemas and the landing files."""

    @abstractmethod
    def landed_lines(self, *formats: str) -> DataFrame:
        """Return the raw landing data for ``formats`` as ``source_file`` and ``value``, one row per line."""

    @abstractmethod
    def accepted(self) -> DataFrame:
        """Return all ingested rows, including rejected lines, with their ``partition`` and ``format``."""

    @abstractmethod
    def trades(self) -> DataFrame:
        """Return the loaded trades."""

    @abstractmethod
    def quotes(self) -> DataFrame:
        """Return the loaded quotes."""

    @abstractmethod
    def corporate_actions(self) -> DataFrame:
        """Return split and dividend notices, or an empty DataFrame if the table is missing."""

    @abstractmethod
    def deliveries(self, *formats: str) -> tuple[Store, Iterator[date]]:
        """Return an empty scratch store and the sorted delivery dates, each yielded once its files are readable."""

    def landed_store(self, *formats: str) -> Store:
        """Return an empty scratch store with access to all landing files for ``formats``."""
        store, dates = self.deliveries(*formats)
        list(dates)
        return store

    def accepted_records(self) -> DataFrame:
        """Return every ingested version of each trade and quote, with its ``format``."""
        return (
            self.accepted()
            .filter(F.col("rec_type").isin(*RECORD_TYPES))
            .drop("partition")
        )

    def ticks(self) -> DataFrame:
        """Return the union of the loaded trades and quotes."""
        return union_ticks(self.trades(), self.quotes())


@dataclass(frozen=True)
class SnapshotTickData(TickData):
    """Reads a snapshot with one unpartitioned table per stage, at ``<folder>/<name>.parquet``.

    The table names are ``landing_csv``, ``landing_json``, ``accepted_csv``, ``accepted_json``,
    ``daily_trade``, ``daily_quote`` and, optionally, ``corporate_actions``.
    """

    spark: SparkSession
    folder: str

    def landed_lines(self, *formats: str) -> DataFrame:
        return union_ticks(
            *(
                self._table(f"landing_{fmt}", ("source_file", "value"))
                for fmt in formats
            )
        )

    def accepted(self) -> DataFrame:
        return union_formats(
            {
                fmt: self._table(f"accepted_{fmt}", (*RECORD_COLUMNS, "partition"))
                for fmt in FORMATS
            }
        )

    def trades(self) -> DataFrame:
        return self._table("daily_trade", TRADE_COLUMNS)

    def quotes(self) -> DataFrame:
        return self._table("daily_quote", QUOTE_COLUMNS)

    def corporate_actions(self) -> DataFrame:
        return read_table(
            self.spark,
            f"{self.folder}/corporate_actions.parquet",
            build_schema_ddl(ACTION_COLUMNS),
        )

    def deliveries(self, *formats: str) -> tuple[Store, Iterator[date]]:
        store = Store.scratch(self.spark)
        return store, write_landing_by_date(
            self.landed_lines(*formats), store.landing_root
        )

    def _table(self, name: str, columns: tuple[str, ...]) -> DataFrame:
        return self.spark.read.schema(build_schema_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )


@dataclass(frozen=True)
class StoreTickData(TickData):
    """Reads the current contents of a store. Landing files are read in place."""

    store: Store

    def landed_lines(self, *formats: str) -> DataFrame:
        return union_ticks(
            *(
                read_landing(self.store.spark, self.store.landing_root, fmt)
                for fmt in formats
            )
        )

    def accepted(self) -> DataFrame:
        return self.store.read_accepted().select(*RECORD_COLUMNS, "partition", "format")

    def trades(self) -> DataFrame:
        return self.store.trades.read()

    def quotes(self) -> DataFrame:
        return self.store.quotes.read()

    def corporate_actions(self) -> DataFrame:
        return read_table(
            self.store.spark, self.store.actions_path, build_schema_ddl(ACTION_COLUMNS)
        )

    def deliveries(self, *formats: str) -> tuple[Store, Iterator[date]]:
        spark = self.store.spark
        landing_root = self.store.landing_root
        dates = {
            day
            for fmt in formats
            for day in list_delivery_dates(spark, landing_root, fmt)
        }
        return Store.scratch(spark, landing_root), iter(sorted(dates))


def open_tick_data(spark: SparkSession, folder: str) -> TickData:
    """Open ``folder`` as a store if it contains one, otherwise as a snapshot."""
    store = Store(spark, folder)
    return StoreTickData(store) if store.exists() else SnapshotTickData(spark, folder)
