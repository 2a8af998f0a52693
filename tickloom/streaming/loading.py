"""Streaming ingestion and loading. Late records are never dropped, as a correction may arrive days after its trade."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.parsing import PARSERS
from tickloom.operators.records import union_formats
from tickloom.plans.analytical import refresh_analytics
from tickloom.plans.eod import append_records, compact_tables
from tickloom.schema import (
    ACCEPTED_COLUMNS,
    FORMATS,
    RECORD_COLUMNS,
    RECORD_KEY,
    REJECTED,
    VALUE_COLUMNS,
    build_schema_ddl,
)
from tickloom.sources.landing import validate_file_names, stream_landing
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table
from tickloom.streaming.job import DailyStateJob, StreamJob
from tickloom.streaming.logs import BatchLog


class IngestStream(StreamJob):
    """Parses landing files as they arrive and appends the rows, partitioned by record type.

    Spark's file sink tracks committed files in a metadata log, so each line is visible exactly once.
    """

    _SCHEMA = build_schema_ddl(
        ("format", *RECORD_COLUMNS, "raw", "reject_reason", "source_file", "partition")
    )

    @property
    def _path(self) -> str:
        return f"{self.folder}/ingested"

    def start(self, landing_root: str) -> StreamingQuery:
        """Start ingesting the CSV and JSON files under ``landing_root``."""
        parsed = union_formats(
            {
                fmt: PARSERS[fmt](stream_landing(self.spark, landing_root, fmt))
                for fmt in FORMATS
            }
        )
        return self._writer(parsed, "append").start(
            self._path, "parquet", partitionBy="partition"
        )

    def result(self) -> DataFrame:
        """Return one row per ingested line, including rejected lines."""
        return read_table(self.spark, self._path, self._SCHEMA).select(
            "format", *ACCEPTED_COLUMNS, "source_file"
        )

    def records(self) -> DataFrame:
        """Return ingested trades and quotes as a stream for downstream jobs. This job must have been started once."""
        return (
            self.spark.readStream.schema(self._SCHEMA)
            .parquet(self._path)
            .filter(F.col("partition") != REJECTED)
        )


class UpsertStream(StreamJob):
    """Upserts into the daily tables of the store in ``folder``. Cost scales with batch size, not table size."""

    def start(
        self, records: DataFrame, after_batch: Callable[[DataFrame], None] | None = None
    ) -> StreamingQuery:
        """Append each batch of ``records`` to its date partitions as a delta, then call ``after_batch`` if given."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_records(Store(self.spark, self.folder), batch_df)
            if after_batch:
                after_batch(batch_df)

        return self._for_each_batch(records, upsert_batch)

    def tidy(self) -> None:
        """Compact the deltas into their date partitions."""
        compact_tables(Store(self.spark, self.folder))

    def result(self) -> DataFrame:
        """Return the latest version of each record."""
        return Store(self.spark, self.folder).read_ticks()


class DeduplicationStream(DailyStateJob):
    """Emits each distinct record version once, deduplicating across batches and source formats.

    ``dropDuplicates`` would shuffle every duplicate of a version to one task. An aggregation combines
    them before the shuffle, and its state shows whether the version appeared in an earlier batch.
    """

    _COLUMNS = (*RECORD_KEY, *VALUE_COLUMNS)

    @property
    def _versions(self) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/versions", build_schema_ddl(self._COLUMNS)
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start appending previously unseen versions from ``records``."""
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped_records = records.withColumn("batch_time", F.current_timestamp())
        is_new = (F.min("batch_time") == F.max("batch_time")).alias(
            "only_in_this_batch"
        )
        return self._aggregate(
            timestamped_records, self._COLUMNS, [is_new], self._publish
        )

    def _publish(self, versions: DataFrame, batch_id: int) -> None:
        self._versions.write(versions.filter("only_in_this_batch"), batch_id)

    def result(self) -> DataFrame:
        """Return all record versions emitted so far."""
        return self._versions.history().drop("batch_id")


def stream_landing_files(
    store: Store, interval: str | None = None, with_analytics: bool = False
) -> None:
    """Stream landing files into the store's daily tables every ``interval``, or until caught up if it is omitted.

    ``with_analytics`` also rebuilds the analytical partitions affected by each batch, which suits long intervals.
    """

    def after_batch(records: DataFrame) -> None:
        for fmt in FORMATS:
            validate_file_names(store.spark, store.landing_root, fmt)
        if with_analytics:
            refresh_analytics(store, records)

    ingest_job = IngestStream(store.spark, store.root, interval)
    ingest_query = ingest_job.start(store.landing_root)
    if interval is None:
        ingest_query.awaitTermination()
    upsert_job = UpsertStream(store.spark, store.root, interval)
    upsert_query = upsert_job.start(ingest_job.records(), after_batch)
    try:
        # Poll both queries so that a failure in either one is raised.
        while not upsert_query.awaitTermination(timeout=1):
            ingest_query.awaitTermination(timeout=1)
    finally:
        ingest_query.stop()
        upsert_query.stop()
    upsert_job.tidy()
