"""The tick store: data for all pipeline stages under one root directory.

::

    input_data/<format>/<date>/<exchange>/      raw landing files
    accepted/format=/batch=/partition=T|Q|B/    typed records and rejected lines
    trade/trade_dt=/, quote/trade_dt=/          the latest version of every record
    analytical/partition_date=/                 quotes enriched with trade indicators
    corporate_actions/                          split and dividend notices
    catalog/<table>/                            data files of published catalog tables
    ingested_files/, runs/                      logs of ingested files and completed steps
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.records import union_ticks
from tickloom.schema import (
    ACCEPTED_COLUMNS,
    ANALYTICAL_COLUMNS,
    FORMATS,
    LOADED_COLUMNS,
    QUOTE,
    QUOTE_COLUMNS,
    TRADE,
    TRADE_COLUMNS,
    build_schema_ddl,
)
from tickloom.session import new_scratch_path
from tickloom.sources.deltas import RecordTable
from tickloom.sources.files import FileSystemClient
from tickloom.sources.landing import LANDING_FOLDER
from tickloom.sources.tables import DatePartitionedTable, read_table, save_table


class Store:
    """Reads and writes the tables under ``root``, which may be any Hadoop URI.

    Landing files are treated as read-only, so they may be located under a separate ``landing_root``.
    """

    def __init__(self, spark: SparkSession, root: str, landing_root: str | None = None):
        self.spark = spark
        self.root = root
        self.landing_root = landing_root or root
        self.actions_path = f"{root}/corporate_actions"
        self._catalog = f"{root}/catalog"
        self._accepted = f"{root}/accepted"
        self.trades = RecordTable(spark, f"{root}/trade", TRADE_COLUMNS)
        self.quotes = RecordTable(spark, f"{root}/quote", QUOTE_COLUMNS)
        self.analytical = DatePartitionedTable(
            spark, f"{root}/analytical", ANALYTICAL_COLUMNS, "partition_date"
        )
        self.daily = {TRADE: self.trades, QUOTE: self.quotes}

    @classmethod
    def scratch(cls, spark: SparkSession, landing_root: str | None = None) -> Store:
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"), landing_root)

    def exists(self) -> bool:
        """Return whether the store has a landing, accepted, trade or quote directory."""
        stage_paths = (
            f"{self.root}/{LANDING_FOLDER}",
            self._accepted,
            self.trades.path,
            self.quotes.path,
        )
        return any(map(FileSystemClient(self.spark).exists, stage_paths))

    def read_ticks(self, *extra_columns: str) -> DataFrame:
        """Return the union of the trade and quote tables, with nulls in the other record type's columns."""
        dfs = (
            table.with_columns(*extra_columns).read() for table in self.daily.values()
        )
        return union_ticks(*dfs).select(*LOADED_COLUMNS, *extra_columns)

    def write_accepted(self, parsed_df: DataFrame, fmt: str, batch: str) -> None:
        """Write parsed lines partitioned by record type, overwriting the entire ``batch`` for ``fmt``."""
        writer = parsed_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._batch_folder(fmt, batch), "overwrite", "partition")

    def read_accepted(
        self, partitions: Iterable[str] | None = None, batch: str | None = None
    ) -> DataFrame:
        """Read accepted rows of both formats, optionally filtered by record type (T, Q, B) or batch."""
        schema = build_schema_ddl((*ACCEPTED_COLUMNS, "source_file", "format", "batch"))
        batch_paths = (
            None
            if batch is None
            else [self._batch_folder(fmt, batch) for fmt in FORMATS]
        )
        df = read_table(self.spark, self._accepted, schema, batch_paths)
        return (
            df
            if partitions is None
            else df.filter(F.col("partition").isin(*partitions))
        )

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Save ``df`` as the catalog table ``name``, with its data files in the store, and return the table."""
        return save_table(df, name, f"{self._catalog}/{name}")

    def attach_catalog(self) -> list[str]:
        """Register the published tables in the session catalog and return their names. No metastore is required."""
        fs = FileSystemClient(self.spark)
        table_names = fs.names(self._catalog)
        for name in table_names:
            if not self.spark.catalog.tableExists(name):
                self.spark.catalog.createTable(
                    name, fs.absolute(f"{self._catalog}/{name}"), "parquet"
                )
        return table_names

    def _batch_folder(self, fmt: str, batch: str) -> str:
        return f"{self._accepted}/format={fmt}/batch={batch}"
