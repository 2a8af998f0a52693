"""Queries that replay stored data through the streaming jobs in batches, restarting each job between batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.closes import prior_closes
from tickloom.plans.analytical import lookback_days
from tickloom.queries.analytical import RUN_DAY
from tickloom.schema import FORMATS
from tickloom.session import new_scratch_path
from tickloom.sources.tables import build_date_filter
from tickloom.sources.tick_data import open_tick_data
from tickloom.streaming.analytics import (
    ProvisionalIndicatorStream,
    QuoteAnalyticsStream,
)
from tickloom.streaming.bars import MinuteBarStream
from tickloom.streaming.loading import DeduplicationStream, IngestStream, UpsertStream
from tickloom.streaming.monitors import (
    TradingBurstStream,
    MovementAlertStream,
    MovingAverageStream,
    TickerBoardStream,
)
from tickloom.streaming.replay import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV and JSON files as they land, one delivery date at a time, storing each line exactly once."""
    store, delivery_dates = open_tick_data(spark, data_dir).deliveries(*FORMATS)
    job = IngestStream(spark, store.root)
    for _ in delivery_dates:
        job.start(store.landing_root).awaitTermination()
    return job.result().drop("reject_reason", "source_file")


def stream_eod_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records and corrections into the daily tables as they arrive."""
    return replay(
        UpsertStream(spark, new_scratch_path(spark, "stream")),
        open_tick_data(spark, data_dir).accepted_records(),
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across resends and file formats, emitting each distinct version once."""
    job = DeduplicationStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, open_tick_data(spark, data_dir).accepted_records())


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from the accepted feed, updating them when trades are corrected."""
    job = MinuteBarStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, open_tick_data(spark, data_dir).accepted_records())


def stream_provisional_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each quote once with the indicators available so far, plus records quarantined as late or incomplete."""
    job = ProvisionalIndicatorStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, open_tick_data(spark, data_dir).accepted_records())


def stream_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trade price over a 30-minute window that slides every five minutes."""
    return replay(
        MovingAverageStream(spark, new_scratch_path(spark, "stream")),
        open_tick_data(spark, data_dir).trades(),
    )


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming trades into bursts of continuous trading."""
    return replay(
        TradingBurstStream(spark, new_scratch_path(spark, "stream")),
        open_tick_data(spark, data_dir).trades(),
    )


def stream_ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest trade and quote for each symbol and exchange."""
    data = open_tick_data(spark, data_dir)
    return replay(
        TickerBoardStream(spark, new_scratch_path(spark, "stream")),
        data.trades(),
        data.quotes(),
    )


def stream_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when streaming quotes deviate more than 5% from their prior close."""
    data = open_tick_data(spark, data_dir)
    job = MovementAlertStream(
        spark, new_scratch_path(spark, "stream"), prior_closes(data.trades())
    )
    return replay(job, data.quotes())


def stream_quote_analytics(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Enrich the quote stream for ``day`` with streamed trades and stored closes. Final rows match the batch job."""
    data = open_tick_data(spark, data_dir)
    day_filter = build_date_filter([day])
    lookback_trades = data.trades().filter(build_date_filter(lookback_days([day])))
    job = QuoteAnalyticsStream(
        spark,
        new_scratch_path(spark, "stream"),
        prior_closes(lookback_trades).filter(day_filter),
    )
    return replay(
        job, data.trades().filter(day_filter), data.quotes().filter(day_filter)
    )
