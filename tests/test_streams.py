"""Tests for streaming jobs: out-of-order ticks, corrections and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.ticks import (
    DAY,
    make_timestamp,
    days_before,
    quote,
    records,
    make_trade,
    trades,
    values,
)
from tickloom.operators.closes import prior_closes
from tickloom.queries import streams_sql
from tickloom.queries.shared_sql import HAS_SESSION_AND_TIME, RECORD_KEY, RECORDS
from tickloom.queries.streams import stream_provisional_indicators
from tickloom.schema import LOADED_COLUMNS, build_schema_ddl
from tickloom.sources.tables import build_date_filter
from tickloom.sources.tick_data import SnapshotTickData
from tickloom.streaming.analytics import (
    ProvisionalIndicatorStream,
    QuoteAnalyticsStream,
)
from tickloom.streaming.bars import MinuteBarStream
from tickloom.streaming.loading import DeduplicationStream, UpsertStream
from tickloom.streaming.logs import BatchLog, KeyedLog, TickLog
from tickloom.streaming.monitors import TradingBurstStream, MovingAverageStream
from tickloom.streaming.replay import replay


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that writes ticks as one micro-batch, runs a job until caught up, and returns its result."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    stream = spark.readStream.schema(build_schema_ddl(LOADED_COLUMNS)).parquet(
        str(source_dir)
    )

    def send_batch(job, *ticks):
        if ticks:
            records(spark, *ticks).coalesce(1).write.parquet(
                str(source_dir), mode="append"
            )
        streams_by_type = stream.filter("rec_type = 'T'"), stream.filter(
            "rec_type = 'Q'"
        )
        job.start(
            *(streams_by_type if isinstance(job, QuoteAnalyticsStream) else [stream])
        ).awaitTermination()
        return job.result()

    return send_batch


def make_failing_log_write(log_name):
    """Return a ``BatchLog.write`` replacement that raises after writing to ``log_name``, forcing a batch replay."""

    def write_and_fail(log, df, batch_id, original_write=BatchLog.write):
        original_write(log, df, batch_id)
        if log.path.endswith(log_name):
            raise OSError("outage made up for the test")

    return write_and_fail


def test_upsert_result_is_unchanged_by_reverse_arrival_order(spark, store, odd_dir):
    reverse_order = -F.unix_micros(F.col("arrival_tm").cast("timestamp"))
    result = replay(
        UpsertStream(spark, store.root),
        SnapshotTickData(spark, odd_dir).accepted_records(),
        order=reverse_order,
    )
    assert_same_rows(result.toArrow(), run_sql(streams_sql.UPSERTED_RECORDS, odd_dir))


def test_quote_analytics_are_independent_of_input_order(spark, store, odd_dir):
    data = SnapshotTickData(spark, odd_dir)
    date_filter = build_date_filter([DAY])
    job = QuoteAnalyticsStream(
        spark, store.root, prior_closes(data.trades()).filter(date_filter)
    )
    hash_order = F.hash("event_tm", "event_seq_nb")
    result = replay(
        job,
        data.trades().filter(date_filter),
        data.quotes().filter(date_filter),
        order=hash_order,
    )
    assert_same_rows(
        result.toArrow(), run_sql(streams_sql.ANALYTICS_OF_STREAMED_QUOTES, odd_dir)
    )


def test_late_trade_updates_subsequent_quotes_despite_batch_retry(
    spark, store, send, monkeypatch
):
    job = QuoteAnalyticsStream(spark, store.root, prior_closes(trades(spark)))
    initial_result = send(
        job,
        make_trade(0, 1),
        make_trade(1700, 2),
        make_trade(3400, 4),
        quote(9000),
        quote(9000),
        quote(9100),
    )
    assert values(initial_result, "last_trade_pr", "last_mov_avg_pr") == [(4, 3)] * 3
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", make_failing_log_write("revised_quotes"))
        send(job, quote(9020), make_trade(9050, 8))
    assert values(send(job), "last_trade_pr", "last_mov_avg_pr") == [(4, 3)] * 3 + [
        (8, 8)
    ]


def test_replayed_batch_is_not_counted_twice(spark, store, send, monkeypatch):
    job = MovingAverageStream(spark, store.root)
    send(job, make_trade(0, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", make_failing_log_write("moving_averages"))
        send(job, make_trade(1, 3))
    assert values(send(job), "trades", "mov_avg_pr", order=()) == [(2, 2)] * 6


def test_bounded_state_evicts_old_days_but_keeps_their_output(spark, store, send):
    job = MovingAverageStream(spark, store.root, state_days=3)
    old_day = days_before(5)
    send(
        job,
        make_trade(0, 1, day=old_day),
        make_trade(0, 2),
        make_trade(0, 9, day=date(2999, 1, 1)),
    )
    averages = send(job, make_trade(1, 5, day=old_day), make_trade(1, 4))
    assert set(values(averages, "trade_dt", "mov_avg_pr", order=())) == {
        (old_day, 1),
        (DAY, 3),
    }
    state = spark.read.format("statestore").load(
        f"{store.root}/checkpoints/MovingAverageStream"
    )
    assert state.select("key.trade_dt").distinct().collect() == [(DAY,)]
    assert values(job.excluded(), "trade_dt", "trade_pr") == [
        (old_day, 5),
        (date(2999, 1, 1), 9),
    ]


def test_deduplication_emits_each_version_once_despite_batch_retry(
    spark, store, send, monkeypatch
):
    job = DeduplicationStream(spark, store.root)
    send(job, make_trade(0, 1), make_trade(0, 1, delay=5), make_trade(1, 0.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", make_failing_log_write("versions"))
        send(
            job,
            make_trade(0, 2, delay=60),
            make_trade(0, 1, delay=999_999),
            make_trade(1, -0.0),
        )
    assert values(send(job), "trade_pr") == [1, 2, 0]


def test_corrections_update_and_delete_bars(spark, store, send):
    job = MinuteBarStream(spark, store.root)
    assert values(
        send(job, make_trade(0, 10), make_trade(1, 99), make_trade(60, 11)),
        "high_pr",
        order=["bar_start"],
    ) == [99, 11]
    corrected = send(job, make_trade(1, 9, delay=500), make_trade(60, None, delay=500))
    assert values(corrected, "bar_start", "high_pr", "close_pr", order=()) == [
        (make_timestamp(0), 10, 9)
    ]


def test_late_trade_merges_two_bursts(spark, store, send):
    job = TradingBurstStream(spark, store.root)
    assert send(job, make_trade(0, 1), make_trade(600, 1)).count() == 2
    assert values(
        send(job, make_trade(300, 1)), "first_tm", "last_tm", "trades", order=()
    ) == [(make_timestamp(0), make_timestamp(600), 3)]


def test_provisional_quotes_are_published_once_with_available_data(spark, store, send):
    job = ProvisionalIndicatorStream(spark, store.root)
    send(job, make_trade(0, 5, day=days_before(1)), make_trade(0, 10), quote(10))
    corrections = make_trade(0, 12, delay=60), quote(10, bid=7.0, delay=60)
    result = send(
        job,
        *corrections,
        make_trade(15, 99, delay=3600),
        quote(20, delay=50),
        quote(30, symbol=None),
    )
    assert values(
        result, "status", "batch_id", "bid_pr", "last_trade_pr", "close_pr"
    ) == [
        ("published", 0, 10, 10, 5),
        ("late", 1, None, None, None),
        ("published", 1, 10, 12, 5),
        ("incomplete", 1, 10, None, None),
    ]


def test_every_edge_case_record_is_processed_or_quarantined(spark, odd_dir):
    on_time = f"coalesce({HAS_SESSION_AND_TIME} AND arrival_tm <= event_tm + INTERVAL 10 MINUTES, false)"
    expected_sql = f"""
        SELECT DISTINCT {RECORD_KEY}, true AS published FROM {RECORDS} WHERE rec_type = 'Q' AND {on_time}
        UNION ALL SELECT {RECORD_KEY}, false FROM {RECORDS} WHERE NOT {on_time}"""
    result = stream_provisional_indicators(spark, odd_dir)
    statuses = result.selectExpr(
        *RECORD_KEY.split(", "), "status = 'published' AS published"
    )
    assert_same_rows(statuses.toArrow(), run_sql(expected_sql, odd_dir))


def test_provisional_quote_ignores_trades_with_later_arrival_or_event_time(
    spark, store, send
):
    delayed_trade = make_trade(10, 20, delay=100)
    correction = make_trade(0, 12, delay=200)
    later_trade = make_trade(400, 70)
    quotes = (
        quote(-50, delay=10),
        quote(20),
        quote(150),
        quote(250),
        quote(390, delay=60),
        quote(410),
    )
    result = send(
        ProvisionalIndicatorStream(spark, store.root),
        make_trade(0, 10),
        delayed_trade,
        correction,
        later_trade,
        *quotes,
    )
    expected = [(None, None), (10, 10), (20, 15), (20, 16), (20, 16), (70, 34)]
    assert values(result, "last_trade_pr", "last_mov_avg_pr") == expected
    result = send(
        ProvisionalIndicatorStream(spark, store.root),
        make_trade(1810, 30),
        quote(1900),
        quote(20_000),
    )
    assert values(result, "last_trade_pr", "last_mov_avg_pr") == [
        *expected,
        (30, 40),
        (30, 40),
    ]


@pytest.mark.parametrize(
    "kind", [MinuteBarStream, QuoteAnalyticsStream, ProvisionalIndicatorStream]
)
def test_in_order_ticks_do_not_rescan_full_day(spark, store, send, monkeypatch, kind):
    def read_and_count(log, half_hours, original_read=TickLog.read):
        rows_read.append(original_read(log, half_hours).count())
        return original_read(log, half_hours)

    rows_read = []
    extra_args = [prior_closes(trades(spark))] if kind is QuoteAnalyticsStream else []
    monkeypatch.setattr(TickLog, "read", read_and_count)
    job = kind(spark, store.root, *extra_args)
    send(job, make_trade(0, 1), make_trade(1, 3))
    result = send(job, make_trade(7200, 9, symbol="BBB"), quote(7201))
    if kind is MinuteBarStream:
        assert rows_read == [2, 1]
    else:
        assert rows_read == [2, 2] and values(
            result, "last_trade_pr", "last_mov_avg_pr"
        ) == [(3, 2)]


@pytest.mark.parametrize(
    "columns", [("trade_dt", "symbol", "trade_pr"), ("symbol", "trade_pr")]
)
def test_compacted_log_reads_only_latest_snapshot_and_later_batches(
    spark, tmp_path, columns
):
    log = KeyedLog(
        spark, str(tmp_path), build_schema_ddl(columns), ["symbol"], compact_every=3
    )
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        log.write(
            records(
                spark, make_trade(0, batch_id, symbol="BUSY" if batch_id else "QUIET")
            ).coalesce(1),
            batch_id,
        )
    assert values(log.current(), "symbol", "trade_pr", "batch_id", order=()) == [
        ("BUSY", 7, 7),
        ("QUIET", 0, 0),
    ]
    assert len(log.current().inputFiles()) == 3
