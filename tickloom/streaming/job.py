"""Base classes for streaming jobs: checkpointing, triggers, and optional state eviction without data loss."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.functions.predicates import all_not_null
from tickloom.operators.records import union_ticks
from tickloom.schema import LOADED_COLUMNS, build_schema_ddl
from tickloom.session import materialize
from tickloom.settings import overridden
from tickloom.sources.tables import build_date_filter, count_rows_by_date
from tickloom.streaming.logs import BatchLog

Publisher = Callable[[DataFrame, int], None]

# Compaction interval, in batches, for logs that the job does not read back and whose rows are rarely superseded.
INFREQUENT_COMPACTION_INTERVAL = 128

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs indefinitely. Without one, it
    processes all available data and stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *inputs) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def tidy(self) -> None:
        """Run optional maintenance that is best deferred until the job has caught up and stopped."""

    def _writer(self, stream: DataFrame, output_mode: str) -> DataStreamWriter:
        writer = stream.writeStream.outputMode(output_mode).trigger(**self._trigger)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
        )

    def _for_each_batch(
        self, stream: DataFrame, process_batch: Publisher, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. It must be idempotent, as batches are replayed after a failure."""
        with _use_rocksdb_state_store(stream.sparkSession):
            return self._writer(stream, output_mode).foreachBatch(process_batch).start()


class DailyStateJob(StreamJob):
    """Base class for stateful aggregations by trade date. Partial aggregation reduces hot keys before the shuffle.

    By default, state is retained indefinitely, so ticks are included however late they arrive.
    Long-running jobs can set ``state_days`` to evict state for trade dates that many days behind
    the latest one. Further ticks for evicted dates, and ticks without a plausible trade date, are
    logged as ``excluded`` for the end-of-day load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_days: int | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._state_days = state_days
        self._excluded = BatchLog(
            spark,
            f"{folder}/excluded/{type(self).__name__}",
            build_schema_ddl(LOADED_COLUMNS),
        )

    def excluded(self) -> DataFrame:
        """Return the ticks excluded from the result by ``state_days``, with their ``batch_id``."""
        return self._excluded.history()

    def _aggregate(
        self,
        ticks: DataFrame,
        group_by: Sequence[Column | str],
        aggregates: Sequence[Column],
        publish: Publisher,
    ) -> StreamingQuery:
        """Aggregate ``ticks`` by ``group_by``, which must include ``trade_dt``, and publish the updated rows."""
        if self._state_days is None:
            return self._for_each_batch(
                ticks.groupBy(*group_by).agg(*aggregates), publish, "update"
            )

        def publish_and_log_excluded(batch_df: DataFrame, batch_id: int) -> None:
            # Every included tick updates a row for its trade date, so ticks on dates with no updates were excluded.
            batch_df = materialize(batch_df)
            updates = batch_df.filter(F.isnull("_tick"))
            input_ticks = batch_df.filter(all_not_null("_tick")).select("_tick.*")
            excluded = input_ticks.filter(
                ~F.coalesce(
                    build_date_filter(count_rows_by_date(updates)), F.lit(False)
                )
            )
            self._excluded.write(
                excluded.to(StructType.fromDDL(self._excluded.schema)), batch_id
            )
            publish(updates, batch_id)

        # A mistyped far-future date must not advance the watermark past all valid dates.
        valid_trade_date = F.when(
            F.col("trade_dt") <= F.date_add(F.current_date(), 1), F.col("trade_dt")
        )
        valid_ticks = ticks.withColumn(
            "_day", valid_trade_date.cast("timestamp")
        ).filter(all_not_null("_day"))
        aggregated = (
            valid_ticks.withWatermark("_day", f"{self._state_days} days")
            .groupBy(*group_by, "_day")
            .agg(*aggregates)
        )
        updates_and_ticks = union_ticks(
            aggregated.drop("_day"), ticks.select(F.struct("*").alias("_tick"))
        )
        return self._for_each_batch(
            updates_and_ticks, publish_and_log_excluded, "update"
        )


def _use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    missing_settings = {
        name: value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    return overridden(spark, missing_settings)
