"""Streaming quote enrichment, with either eventually consistent or append-only output.

Ticks are logged rather than held in keyed state, where a high-volume session would cause task skew. A batch recomputes
each affected session from the half-hour bucket of its earliest tick in that session. It reads the log from the preceding
bucket onward and uses one summary per session for all earlier trades, so the cost of in-order ticks stays constant all day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.predicates import has_session_and_time, all_not_null
from tickloom.operators.arrivals import (
    compute_feed_states,
    with_point_in_time_indicators,
)
from tickloom.operators.closes import (
    forward_fill_closes,
    with_price_movement,
    session_closes,
)
from tickloom.operators.corrections import latest_per_key, group_by_record
from tickloom.operators.enrichment import enrich_quotes
from tickloom.operators.moving import moving_average
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.plans.analytical import lookback_days
from tickloom.schema import (
    ANALYTICAL_COLUMNS,
    LOADED_COLUMNS,
    QUOTE_VALUE_COLUMNS,
    RECORD_KEY,
    SESSION_KEY,
    TICK_KEY,
    TRADE,
    TRADE_ORDER,
    TRADE_VALUE_COLUMNS,
    build_schema_ddl,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.tables import build_date_filter
from tickloom.streaming.job import INFREQUENT_COMPACTION_INTERVAL, StreamJob
from tickloom.streaming.logs import (
    HALF_HOURS_PER_DAY,
    BatchLog,
    KeyedLog,
    TickLog,
    get_half_hour_bucket,
)

# A summary stores one mark per half-hour bucket with trades: the indicator values at the end of the bucket.
_TRADE_MARK_COLUMNS = ("event_tm", "arrival_tm", "trade_pr", "mov_avg_pr")
_SUMMARY_SCHEMA = f"{build_schema_ddl(SESSION_KEY)}, marks array<struct<half_hour int, {build_schema_ddl(_TRADE_MARK_COLUMNS)}>>"


class _AffectedSessions:
    """The sessions in a batch. Each is recomputed from ``reopened``, the bucket of its earliest ``time_col``."""

    def __init__(self, ticks: DataFrame, time_col: Column, *extra_aggregates: Column):
        sessions = ticks.groupBy(*SESSION_KEY).agg(
            F.min(get_half_hour_bucket(time_col)).alias("reopened"), *extra_aggregates
        )
        self._sessions = LookupTable(sessions, SESSION_KEY)
        self._first_of_day = dict(
            self._sessions.table.groupBy("trade_dt").min("reopened").collect()
        )
        self.days = set(self._first_of_day)

    def ticks(self, log: TickLog) -> DataFrame:
        """Read the logged ticks needed to recompute the indicators of the affected buckets."""
        logged_ticks = log.read(
            {
                day: range(first_bucket - 1, HALF_HOURS_PER_DAY)
                for day, first_bucket in self._first_of_day.items()
            }
        )
        return self._sessions.join(logged_ticks).filter(
            F.col("half_hour") >= F.col("reopened") - 1
        )

    def summarize(
        self,
        indicators: DataFrame,
        order_by: Sequence[str],
        summaries: KeyedLog,
        batch_id: int,
    ) -> DataFrame:
        """Union recomputed ``indicators`` with earlier buckets' marks, update ``summaries`` and return the union."""
        recomputed = self._sessions.join(
            indicators.withColumn("half_hour", get_half_hour_bucket(F.col("event_tm")))
        )
        stored_marks = self._sessions.join(
            summaries.current(self.days).select(*SESSION_KEY, F.inline("marks"))
        )
        is_affected = F.col("half_hour") >= F.col("reopened")
        combined = materialize(
            union_ticks(
                recomputed.filter(is_affected), stored_marks.filter(~is_affected)
            )
        )

        last_values = (
            F.max_by(name, F.when(all_not_null(name), F.struct(*order_by))).alias(name)
            for name in _TRADE_MARK_COLUMNS
        )
        marks = combined.groupBy(*SESSION_KEY, "half_hour").agg(
            F.struct("half_hour", *last_values).alias("mark")
        )
        summaries.write(
            marks.groupBy(*SESSION_KEY).agg(F.collect_list("mark").alias("marks")),
            batch_id,
        )
        return combined


class QuoteAnalyticsStream(StreamJob):
    """Keeps the analytical rows of streamed quotes consistent with the batch job's output.

    Each batch enriches its new quotes and updates published quotes at or after the batch's earliest
    trade in the same session. ``closes`` holds the stored prior closes for the streamed trade dates.
    """

    # Quotes may be duplicated, so updates use a surrogate key: the row ID within a batch and the batch ID.
    _IDENTITY = ("tick_nb", "logged_in")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        closes: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._closes = materialize(closes)
        surrogate_key_ddl = ", ".join(f"{name} bigint" for name in self._IDENTITY)
        self._ticks = TickLog(
            spark,
            f"{folder}/ticks",
            f"{build_schema_ddl(LOADED_COLUMNS)}, {surrogate_key_ddl}, half_hour int",
        )
        self._summaries = KeyedLog(
            spark, f"{folder}/trade_summaries", _SUMMARY_SCHEMA, SESSION_KEY
        )
        output_schema = f"{build_schema_ddl(ANALYTICAL_COLUMNS)}, {surrogate_key_ddl}"
        self._rows = KeyedLog(
            spark,
            f"{folder}/revised_quotes",
            output_schema,
            self._IDENTITY,
            INFREQUENT_COMPACTION_INTERVAL,
        )

    def start(self, trades: DataFrame, quotes: DataFrame) -> StreamingQuery:
        """Start consuming the trade and quote streams."""
        ticks = (
            union_ticks(trades, quotes)
            .filter(has_session_and_time())
            .select(*LOADED_COLUMNS)
        )
        return self._for_each_batch(ticks, self._publish)

    def _publish(self, ticks: DataFrame, batch_id: int) -> None:
        surrogate_key = {
            "logged_in": F.lit(batch_id).cast("bigint"),
            "tick_nb": F.monotonically_increasing_id(),
        }
        self._ticks.write(ticks.withColumns(surrogate_key), batch_id)

        is_new = F.col("logged_in") == batch_id
        is_trade = F.col("rec_type") == TRADE
        event_time = F.col("event_tm")
        affected = _AffectedSessions(
            ticks, event_time, F.min(F.when(is_trade, event_time)).alias("revise_from")
        )
        recent_ticks = affected.ticks(self._ticks)
        trades_with_avg = moving_average(
            recent_ticks.filter(is_trade).select(*TICK_KEY, "trade_pr")
        )
        trades = affected.summarize(
            trades_with_avg, TRADE_ORDER, self._summaries, batch_id
        )
        quotes = recent_ticks.filter(
            ~is_trade & (is_new | (event_time >= F.col("revise_from")))
        )
        enriched_quotes = enrich_quotes(
            quotes.select(*RECORD_KEY, *QUOTE_VALUE_COLUMNS, *surrogate_key),
            trades,
            self._closes,
        )
        self._rows.write(enriched_quotes, batch_id)

    def result(self) -> DataFrame:
        """Return the latest analytical row for each streamed quote."""
        return self._rows.current().select(*ANALYTICAL_COLUMNS)


class ProvisionalIndicatorStream(StreamJob):
    """Publishes each quote once, in the first batch that contains it, with indicators as of its arrival time.

    Records arriving more than ``max_delay`` after their event time are quarantined as ``late``, and those
    missing a session key or timestamp as ``incomplete``. Quarantined records are kept for the end-of-day load
    and do not affect indicators. Lateness is based on the record's own timestamps rather than a watermark,
    so it is independent of batching, and clock skew at one exchange cannot make other exchanges' records late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(minutes=10),
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._max_delay = max_delay
        self._received = TickLog(
            spark,
            f"{folder}/received",
            f"{build_schema_ddl(LOADED_COLUMNS)}, half_hour int",
        )
        self._diverted = BatchLog(
            spark,
            f"{folder}/diverted",
            f"{build_schema_ddl(LOADED_COLUMNS)}, status string",
        )
        self._summaries = KeyedLog(
            spark, f"{folder}/feed_summaries", _SUMMARY_SCHEMA, SESSION_KEY
        )
        self._closes = KeyedLog(
            spark,
            f"{folder}/closes",
            build_schema_ddl((*SESSION_KEY, "close_pr")),
            SESSION_KEY,
        )
        output_schema = build_schema_ddl((*ANALYTICAL_COLUMNS, "arrival_tm"))
        self._published = BatchLog(spark, f"{folder}/provisional_quotes", output_schema)

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start consuming a stream of accepted trades and quotes."""
        status = F.when(
            ~(has_session_and_time() & all_not_null("arrival_tm")), "incomplete"
        ).when(F.col("arrival_tm") - F.col("event_tm") > F.lit(self._max_delay), "late")
        return self._for_each_batch(
            records.select(*LOADED_COLUMNS, status.alias("status")), self._publish
        )

    def _publish(self, records: DataFrame, batch_id: int) -> None:
        on_time_records = records.filter(F.isnull("status"))
        is_trade = F.col("rec_type") == TRADE
        records_by_log = {
            self._received: on_time_records,
            self._diverted: records.filter(all_not_null("status")),
        }
        run_concurrently(
            self.spark,
            lambda log: log.write(records_by_log[log], batch_id),
            records_by_log,
        )

        # Trades up to max_delay before a quote may still have been in flight when it arrived.
        affected = _AffectedSessions(
            on_time_records, F.col("event_tm") - F.lit(self._max_delay)
        )
        recent_ticks = affected.ticks(self._received)
        trade_versions = recent_ticks.filter(is_trade).select(
            *RECORD_KEY, "arrival_tm", *TRADE_VALUE_COLUMNS
        )
        feed_states = affected.summarize(
            compute_feed_states(trade_versions),
            ("event_tm", "arrival_tm"),
            self._summaries,
            batch_id,
        )
        self._closes.write(session_closes(latest_per_key(trade_versions)), batch_id)

        new_quotes = materialize(
            group_by_record(recent_ticks.filter(~is_trade))
            .agg(
                F.min(F.struct("batch_id", "arrival_tm", *QUOTE_VALUE_COLUMNS)).alias(
                    "first"
                )
            )
            .select(*RECORD_KEY, "first.*")
            .filter(F.col("batch_id") == batch_id)
        )
        closes = forward_fill_closes(
            self._closes.current(lookback_days(affected.days))
        ).filter(build_date_filter(affected.days))
        enriched_quotes = with_price_movement(
            with_point_in_time_indicators(new_quotes, feed_states, closes)
        )
        self._published.write(
            enriched_quotes.withColumn("partition_date", F.col("trade_dt")), batch_id
        )

    def result(self) -> DataFrame:
        """Return published quotes (``status`` is ``published``) and quarantined records, with their ``batch_id``."""
        published = (
            self._published.history()
            .drop("partition_date")
            .withColumn("status", F.lit("published"))
        )
        return union_ticks(self._diverted.history(), published)
