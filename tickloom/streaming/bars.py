"""Streaming price bars that reflect trade corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import slot_start
from tickloom.functions.predicates import has_session_and_time
from tickloom.operators.bars import BAR_PRICES, bar_aggregates
from tickloom.operators.corrections import latest_per_key
from tickloom.operators.spreading import LookupTable
from tickloom.schema import (
    RECORD_KEY,
    SESSION_KEY,
    TRADE,
    TRADE_VALUE_COLUMNS,
    build_schema_ddl,
)
from tickloom.streaming.job import INFREQUENT_COMPACTION_INTERVAL, StreamJob
from tickloom.streaming.logs import KeyedLog, TickLog, get_half_hour_bucket

_BAR_KEY = (*SESSION_KEY, "bar_start")
_VERSION_COLUMNS = (*RECORD_KEY, "arrival_tm", *TRADE_VALUE_COLUMNS)


class MinuteBarStream(StreamJob):
    """Maintains one-minute bars from the latest version of every trade.

    A streaming aggregate cannot retract a high price that is later corrected, so all versions are logged.
    Each batch recomputes only the affected bars, reading just the half-hour partitions that contain them.
    """

    @property
    def _bars(self) -> KeyedLog:
        prices_ddl = ", ".join(f"{name} double" for name in BAR_PRICES)
        schema = f"{build_schema_ddl(SESSION_KEY)}, bar_start timestamp_ntz, {prices_ddl}, trades bigint, volume bigint"
        return KeyedLog(
            self.spark,
            f"{self.folder}/minute_bars",
            schema,
            _BAR_KEY,
            INFREQUENT_COMPACTION_INTERVAL,
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start aggregating the trades in ``records`` into bars."""
        bar_start = slot_start(F.col("event_tm"), timedelta(minutes=1))
        trades = records.filter((F.col("rec_type") == TRADE) & has_session_and_time())
        return self._for_each_batch(
            trades.select(*_VERSION_COLUMNS, bar_start.alias("bar_start")),
            self._publish,
        )

    def _publish(self, trades: DataFrame, batch_id: int) -> None:
        schema = f"{build_schema_ddl(_VERSION_COLUMNS)}, bar_start timestamp_ntz, half_hour int"
        version_log = TickLog(self.spark, f"{self.folder}/trade_versions", schema)
        version_log.write(trades, batch_id)
        affected_bars = LookupTable(trades.select(*_BAR_KEY).distinct(), _BAR_KEY)
        buckets_by_day = affected_bars.table.groupBy("trade_dt").agg(
            F.collect_set(get_half_hour_bucket(F.col("bar_start")))
        )
        trade_versions = affected_bars.join(
            version_log.read(dict(buckets_by_day.collect())), "semi"
        )
        # If all of a bar's trades were voided, it is written with a zero trade count, which acts as a tombstone.
        self._bars.write(
            latest_per_key(trade_versions).groupBy(*_BAR_KEY).agg(*bar_aggregates()),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the latest version of each bar, excluding bars with no trades."""
        return self._bars.current().filter(F.col("trades") > 0).drop("batch_id")
