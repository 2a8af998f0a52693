"""Tick ordering: the replay tape, trade previews and sequence gap detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.predicates import (
    has_session_and_time,
    all_not_null,
    is_priced_trade,
)
from tickloom.operators.records import union_ticks
from tickloom.operators.timeline import Timeline
from tickloom.schema import (
    QUOTE,
    RECORD_KEY,
    SESSION_KEY,
    TRADE,
    TRADE_ORDER,
    TRADE_VALUE_COLUMNS,
    VALUE_COLUMNS,
)
from tickloom.session import materialize

# Sequence numbers are scoped to these columns.
_SEQUENCE_KEY = ("trade_dt", "rec_type", "symbol", "exchange")


def trade_sequence(trades_df: DataFrame) -> tuple[Timeline, DataFrame]:
    """Return a timeline ordered by the ``trade`` struct, and the priced trades as session key plus that struct."""
    sequence_df = trades_df.filter(is_priced_trade()).select(
        *SESSION_KEY, F.struct(*TRADE_ORDER).alias("trade")
    )
    return Timeline.measure(sequence_df, SESSION_KEY, "trade"), sequence_df


def interleave_ticks(trades_df: DataFrame, quotes_df: DataFrame) -> DataFrame:
    """Number each session's ticks in ``tape_nb``, ordered by time, then trades before quotes, then sequence number."""
    tick = F.struct(
        "event_tm",
        (F.col("rec_type") == QUOTE).alias("is_quote"),
        "event_seq_nb",
        *VALUE_COLUMNS,
    )
    ticks_df = (
        union_ticks(trades_df, quotes_df)
        .filter(has_session_and_time())
        .select(*SESSION_KEY, tick.alias("tick"))
    )
    numbered_df = Timeline.measure(ticks_df, SESSION_KEY, "tick").numbered(
        ticks_df, "tape_nb"
    )
    rec_type = F.when(F.col("tick.is_quote"), QUOTE).otherwise(TRADE)
    fields = (f"tick.{name}" for name in ("event_tm", "event_seq_nb", *VALUE_COLUMNS))
    return numbered_df.select(
        *SESSION_KEY, "tape_nb", rec_type.alias("rec_type"), *fields
    )


def preview_trades(trades_df: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the earliest ``num_rows`` trades, numbered in ``row_nb``. Each task emits at most that many rows."""
    sort_columns = (
        "event_tm",
        "symbol",
        "exchange",
        "event_seq_nb",
        "arrival_tm",
        *TRADE_VALUE_COLUMNS,
    )
    sort_order = [F.asc_nulls_last(name) for name in sort_columns]
    row_number = F.row_number().over(Window.orderBy(*sort_order))
    return (
        trades_df.orderBy(*sort_order)
        .limit(num_rows)
        .select(
            row_number.alias("row_nb"), *RECORD_KEY, "arrival_tm", *TRADE_VALUE_COLUMNS
        )
    )


def find_sequence_gaps(ticks_df: DataFrame) -> DataFrame:
    """Find the ranges of sequence numbers missing between received ticks, per session and record type."""
    ranges_df = materialize(
        _received_sequence_ranges(
            ticks_df.filter(all_not_null(*SESSION_KEY, "event_seq_nb"))
        )
    )
    with_previous_df = Timeline.measure(ranges_df, _SEQUENCE_KEY, "first").before(
        ranges_df, {"previous": (F.max, F.col("last"))}
    )
    gap_start = F.col("previous") + 1
    range_start = F.col("first")
    return with_previous_df.filter(gap_start < range_start).select(
        *_SEQUENCE_KEY,
        gap_start.alias("gap_start"),
        (range_start - 1).alias("gap_end"),
        F.try_subtract(range_start, gap_start).alias("missing"),
    )


def _received_sequence_ranges(ticks_df: DataFrame) -> DataFrame:
    """Return disjoint ranges, ``first`` to ``last``, that cover exactly the received sequence numbers.

    The numbers are packed into 64-bit bitmaps before the shuffle, reducing its size by up to 64x.
    """

    def decode_bitmap(mask_sql: str) -> Column:
        return F.expr(
            f"transform(filter(sequence(0, 63), bit -> bit_get({mask_sql}, bit) = 1), bit -> base + bit)"
        )

    bitmaps_df = ticks_df.groupBy(
        *_SEQUENCE_KEY, F.expr("event_seq_nb & ~63 AS base")
    ).agg(F.expr("bit_or(shiftleft(1L, int(event_seq_nb & 63))) AS bits"))
    range_bounds = {
        "first": decode_bitmap("bits & ~shiftleft(bits, 1)"),
        "last": decode_bitmap("bits & ~shiftrightunsigned(bits, 1)"),
    }
    return bitmaps_df.withColumns(range_bounds).select(
        *_SEQUENCE_KEY, F.inline(F.arrays_zip(*range_bounds))
    )
