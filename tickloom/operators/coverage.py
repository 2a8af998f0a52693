"""Data coverage reports: feed outages, missing or misspelt symbols, and quotes without indicators.

Each report aggregates the ticks first, so its windows run over time buckets, days or distinct symbols.
"""

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_CLOSE,
    MARKET_OPEN,
    micros_between,
    trade_date_timestamp,
    slot_start,
)
from tickloom.functions.predicates import all_not_null
from tickloom.operators.asof import asof_fill
from tickloom.operators.closes import prior_closes
from tickloom.operators.records import union_ticks
from tickloom.schema import SESSION_KEY, SYMBOL_DAY_KEY
from tickloom.session import materialize

# Code point offset from printable ASCII characters to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0
_PRINTABLE = string.digits + string.ascii_letters + string.punctuation
# Translation table from lowercase and full-width characters to their normalized forms.
VARIANT_CHARACTERS = string.ascii_lowercase + "".join(
    chr(ord(char) + _FULL_WIDTH_OFFSET) for char in _PRINTABLE
)
NORMALIZED_CHARACTERS = string.ascii_uppercase + _PRINTABLE.upper()


def find_feed_outages(
    ticks: DataFrame, longer_than: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find periods in regular hours with no ticks from an exchange, including entire market days.

    A market day is one on which any exchange had a tick in regular hours. ``exchange_ticks`` counts all such
    ticks for the exchange, which helps distinguish a real feed outage from a misspelt exchange name.
    """
    feed_key = ("trade_dt", "exchange")
    market_open = trade_date_timestamp(MARKET_OPEN)
    market_close = trade_date_timestamp(MARKET_CLOSE)
    # A reportable gap cannot fit inside one bucket, so only each bucket's first and last tick are needed.
    buckets = materialize(
        ticks.filter(
            all_not_null("exchange")
            & F.col("event_tm").between(market_open, market_close)
        )
        .groupBy(*feed_key, slot_start(F.col("event_tm"), longer_than))
        .agg(
            F.min("event_tm").alias("first"),
            F.max("event_tm").alias("last"),
            F.count("*").alias("ticks"),
        )
    )
    missing_days = F.array_except(
        F.lit(_market_days(buckets)).cast("array<int>"),
        F.collect_set(F.unix_date("trade_dt")),
    )
    exchanges = buckets.groupBy("exchange").agg(
        F.sum("ticks").alias("exchange_ticks"), missing_days.alias("missed")
    )
    full_day_gaps = exchanges.select(
        "exchange",
        F.explode(F.transform("missed", F.date_from_unix_date)).alias("trade_dt"),
    )
    gaps = union_ticks(
        buckets.select(
            *feed_key,
            _gaps_around_spans(Window.partitionBy(*feed_key), market_open, market_close)
        ).select(*feed_key, F.inline("gaps")),
        full_day_gaps.withColumns({"after": market_open, "before": market_close}),
    )
    start, end = F.col("after"), F.col("before")
    return (
        gaps.filter(end - start > F.lit(longer_than))
        .join(exchanges, "exchange")
        .select(*feed_key, start, end, micros_between(start, end), "exchange_ticks")
        .toDF(*feed_key, "silent_from", "silent_to", "silent_us", "exchange_ticks")
    )


def _market_days(df: DataFrame) -> list[int]:
    """Return the sorted distinct trade dates as epoch days. There is one row per date, so collecting is safe."""
    return sorted(
        day for (day,) in df.select(F.unix_date("trade_dt")).distinct().collect()
    )


def find_symbol_gaps(ticks: DataFrame) -> DataFrame:
    """Find consecutive market days on which a symbol had no ticks. A market day has a tick for at least one symbol.

    The ``kind`` of a gap is ``before_first_day`` (e.g. a new listing), ``since_last_day``
    (e.g. a delisting), or otherwise ``interruption``.
    """
    symbol_days = materialize(
        ticks.filter(all_not_null(*SYMBOL_DAY_KEY)).select(*SYMBOL_DAY_KEY).distinct()
    )
    market_days = _market_days(symbol_days)
    calendar = F.lit(market_days).cast("array<int>")
    end_sentinel = len(market_days) + 1
    day_index = F.array_position(calendar, F.unix_date("trade_dt")).cast("int")
    gaps = (
        symbol_days.withColumns({"first": day_index, "last": day_index})
        .select(
            "symbol",
            _gaps_around_spans(
                Window.partitionBy("symbol"), F.lit(0), F.lit(end_sentinel)
            ),
        )
        .select("symbol", F.inline("gaps"))
    )
    after, before = F.col("after"), F.col("before")
    kind = (
        F.when(after == 0, "before_first_day")
        .when(before == end_sentinel, "since_last_day")
        .otherwise("interruption")
    )
    return gaps.filter(before - after > 1).select(
        "symbol",
        kind.alias("kind"),
        F.date_from_unix_date(F.element_at(calendar, after + 1)).alias("first_dt"),
        F.date_from_unix_date(F.element_at(calendar, before - 1)).alias("last_dt"),
        (before - after - 1).alias("days"),
    )


def _gaps_around_spans(window: WindowSpec, start: Column, end: Column) -> Column:
    """Return the gap before each ``[first, last]`` interval, plus the gap after a partition's final interval."""
    ordered_window = window.orderBy("first")
    leading_gap = F.struct(
        F.coalesce(F.lag("last").over(ordered_window), start).alias("after"),
        F.col("first").alias("before"),
    )
    trailing_gap = F.struct(F.col("last").alias("after"), end.alias("before"))
    return F.array(
        leading_gap, F.when(F.lead("first").over(ordered_window).isNull(), trailing_gap)
    ).alias("gaps")


def find_symbol_variants(ticks: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case, character width or surrounding spaces."""
    normalized_symbol = F.trim(
        F.translate("symbol", VARIANT_CHARACTERS, NORMALIZED_CHARACTERS)
    )
    most_frequent = F.first("symbol").over(
        Window.partitionBy(normalized_symbol).orderBy(F.desc("ticks"), "symbol")
    )
    return (
        ticks.filter(all_not_null("symbol"))
        .groupBy("symbol")
        .agg(F.count("*").alias("ticks"))
        .withColumn("usual_symbol", most_frequent)
        .filter(F.col("symbol") != F.col("usual_symbol"))
    )


def count_indicator_gaps(
    quotes: DataFrame, trades: DataFrame, max_age: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count quotes per day and exchange with no last trade, a last trade older than ``max_age``, or no prior close."""
    matched = asof_fill(
        quotes.select(*SESSION_KEY, "event_tm"),
        trades.filter(all_not_null("trade_pr")),
        {"traded_at": F.col("event_tm")},
        order=["event_tm"],
        opening=prior_closes(trades).select(*SESSION_KEY, "close_pr"),
    )
    return matched.groupBy("trade_dt", "exchange").agg(
        F.count("*").alias("quotes"),
        F.count_if(F.isnull("traded_at")).alias("without_trade"),
        F.count_if(F.col("event_tm") - F.col("traded_at") > F.lit(max_age)).alias(
            "stale_trade"
        ),
        F.count_if(F.isnull("close_pr")).alias("without_close"),
    )
