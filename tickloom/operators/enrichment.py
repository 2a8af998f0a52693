"""Enrich quotes with trade indicators for analysis."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between
from tickloom.functions.predicates import any_of, has_session_and_time, all_not_null
from tickloom.operators.asof import asof_fill
from tickloom.operators.closes import (
    LOOKBACK_DAYS,
    last_trades,
    with_price_movement,
    prior_closes,
)
from tickloom.operators.moving import moving_average
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.schema import ANALYTICAL_COLUMNS, LISTING_KEY, SESSION_KEY, SYMBOL_DAY_KEY
from tickloom.session import materialize

INDICATORS = ("last_trade_pr", "last_mov_avg_pr", "close_pr")


def with_trade_indicators(
    quotes: DataFrame,
    trades: DataFrame,
    minutes: int = 30,
    resolution: str = "micros",
    **asof_options,
) -> DataFrame:
    """Add ``last_trade_pr`` and ``last_mov_avg_pr`` to every quote. ``asof_options`` are passed to ``asof_fill``.

    The moving average is not recomputed if ``trades`` already has a ``mov_avg_pr`` column.
    """
    fill_columns = {
        "last_trade_pr": F.col("trade_pr"),
        "last_mov_avg_pr": F.col("mov_avg_pr"),
    }
    add_moving_average = partial(moving_average, minutes=minutes, resolution=resolution)
    return asof_fill(
        quotes,
        trades,
        fill_columns,
        prepare=None if "mov_avg_pr" in trades.columns else add_moving_average,
        **asof_options,
    )


def enrich_quotes(
    quotes: DataFrame,
    trades: DataFrame,
    closes: DataFrame,
    minutes: int = 30,
    missing_close: float | None = 0.0,
) -> DataFrame:
    """Add trade indicators, price movements and ``partition_date`` to every quote, shuffling the quotes once.

    Each quote gets the latest trade price and moving average at or before it in the same session,
    with no staleness limit. ``closes`` is the output of ``prior_closes``.
    """
    enriched = with_trade_indicators(
        quotes, trades, minutes, opening=closes.select(*SESSION_KEY, "close_pr")
    )
    return with_price_movement(enriched, missing_close).withColumn(
        "partition_date", F.col("trade_dt")
    )


def quote_analytics(
    quotes: DataFrame,
    trades: DataFrame,
    minutes: int = 30,
    lookback_days: int = LOOKBACK_DAYS,
    missing_close: float | None = 0.0,
) -> DataFrame:
    """Build the analytical row for each quote. ``trades`` must also cover the ``lookback_days`` before the quotes."""
    closes = prior_closes(trades, lookback_days)
    return enrich_quotes(quotes, trades, closes, minutes, missing_close).select(
        *ANALYTICAL_COLUMNS
    )


def legacy_quote_analytics(
    quotes: DataFrame, trades: DataFrame, day: date
) -> DataFrame:
    """Build the analytical rows under the legacy rules, to validate a migration against published figures.

    Quotes from all dates are matched to the *next* trade on ``day`` and its 12-hour moving average at
    second resolution. The close comes from the previous calendar day, and a quote is duplicated for
    each trade tied at the closing time.
    """
    # Join the closes first so that the as-of join accounts for the duplicated rows when partitioning.
    quotes_with_closes = _with_legacy_closes(quotes, trades, day)
    enriched = with_price_movement(_with_legacy_trade(quotes_with_closes, trades, day))
    return enriched.withColumn("partition_date", F.col("trade_dt")).select(
        *ANALYTICAL_COLUMNS
    )


def compare_legacy_rules(quotes: DataFrame, trades: DataFrame, day: date) -> DataFrame:
    """Count the ``legacy_quote_analytics`` rows per exchange whose indicators differ under the default rules."""
    current = enrich_quotes(
        quotes.select(*SESSION_KEY, "event_tm", "bid_pr", "ask_pr"),
        trades,
        prior_closes(trades),
    )
    current = materialize(
        current.select(*LISTING_KEY, "event_tm", F.struct(*INDICATORS).alias("current"))
    )
    mismatches = [
        ~F.col(name).eqNullSafe(F.col("current")[name]) for name in INDICATORS
    ]
    count_conditions = {
        "legacy_rows": F.lit(True),
        **dict(zip(("price_changed", "average_changed", "close_changed"), mismatches)),
        "rows_changed": any_of(mismatches),
    }
    flags = (
        condition.cast("int").alias(name)
        for name, condition in count_conditions.items()
    )
    compared = _with_legacy_closes(
        _with_legacy_trade(current, trades, day), trades, day
    ).select("exchange", *flags)
    combined = union_ticks(
        quotes.select("exchange", F.lit(1).alias("quotes")), compared
    )
    return combined.groupBy("exchange").agg(
        *(F.sum(name).alias(name) for name in ("quotes", *count_conditions))
    )


def _with_legacy_closes(quotes: DataFrame, trades: DataFrame, day: date) -> DataFrame:
    closing_trades = last_trades(
        trades.filter(F.col("trade_dt") == day - timedelta(days=1))
    )
    closes = LookupTable(
        closing_trades.select(*LISTING_KEY, F.col("trade_pr").alias("close_pr")),
        LISTING_KEY,
    )
    return closes.join(quotes, "left").fillna({"close_pr": 0.0})


def _with_legacy_trade(quotes: DataFrame, trades: DataFrame, day: date) -> DataFrame:
    trades_on_day = trades.filter(F.col("trade_dt") == day)
    return with_trade_indicators(
        quotes,
        trades_on_day,
        minutes=720,
        resolution="seconds",
        key=LISTING_KEY,
        direction="forward",
    )


def _asof_join_trades(
    quotes: DataFrame, trades: DataFrame, fields: tuple[str, ...], **asof_options
) -> DataFrame:
    priced_trades = trades.filter(has_session_and_time() & all_not_null("trade_pr"))
    return asof_fill(
        quotes,
        priced_trades,
        {f"_{name}": F.col(name) for name in fields},
        **asof_options,
    )


def with_previous_trade(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Add the price, time and age of the session's last priced trade strictly before each quote."""
    return _asof_join_trades(
        quotes, trades, ("trade_pr", "event_tm"), allow_exact=False
    ).select(
        *quotes.columns,
        F.col("_trade_pr").alias("last_trade_pr"),
        F.col("_event_tm").alias("last_trade_tm"),
        micros_between(F.col("_event_tm"), F.col("event_tm")).alias("age_us"),
    )


def with_next_trade(
    quotes: DataFrame, trades: DataFrame, allow_exact: bool = True
) -> DataFrame:
    """Add the price, time and wait time of the session's first priced trade at or after each quote."""
    matched = _asof_join_trades(
        quotes,
        trades,
        ("trade_pr", "event_tm"),
        direction="forward",
        allow_exact=allow_exact,
    )
    return matched.select(
        *quotes.columns,
        F.col("_trade_pr").alias("next_trade_pr"),
        F.col("_event_tm").alias("next_trade_tm"),
        micros_between(F.col("event_tm"), F.col("_event_tm")).alias("wait_us"),
    )


def with_consolidated_trade(
    quotes: DataFrame, trades: DataFrame, max_age_minutes: int = 30
) -> DataFrame:
    """Add the symbol's latest priced trade on any exchange, unless it is older than ``max_age_minutes``."""
    output_names = {
        "trade_pr": "last_trade_pr",
        "event_tm": "last_trade_tm",
        "exchange": "last_trade_exchange",
    }
    order = ("event_tm", "exchange", "event_seq_nb", "trade_pr")
    matched = _asof_join_trades(
        quotes, trades, tuple(output_names), key=SYMBOL_DAY_KEY, order=order
    )
    is_fresh = F.col("event_tm") - F.col("_event_tm") <= F.lit(
        timedelta(minutes=max_age_minutes)
    )
    return matched.select(
        *quotes.columns,
        *(
            F.when(is_fresh, F.col(f"_{field}")).alias(name)
            for field, name in output_names.items()
        ),
    )
