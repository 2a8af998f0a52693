"""Moving-average trend analytics: market breadth per exchange and a trend-following backtest."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_CLOSE,
    MARKET_OPEN,
    MICROSECOND,
    trade_date_timestamp,
    time_buckets_between,
)
from tickloom.functions.predicates import (
    has_session_and_time,
    is_priced_trade,
    is_two_sided_quote,
)
from tickloom.functions.prices import PRICE_SCALE, to_decimal_units, to_price_units
from tickloom.operators.asof import asof_fill
from tickloom.operators.closes import prior_closes
from tickloom.operators.moving import with_trend
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import QUOTE_ORDER, SESSION_KEY, TICK_KEY, TRADE_ORDER


def breadth(
    trades: DataFrame, interval: timedelta = timedelta(minutes=5), minutes: int = 30
) -> DataFrame:
    """Compare stocks with their prior close and moving average, per exchange and ``interval`` of regular hours.

    A stock is included from its first trade of the day, provided it has a prior close. Trades are first
    reduced to one per stock and interval, so later steps scale with the number of stocks, not trades.
    """
    trades = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    open_time = trade_date_timestamp(MARKET_OPEN)
    num_buckets = (MARKET_CLOSE - MARKET_OPEN) // interval
    first_bucket = (
        F.greatest(
            time_buckets_between(
                open_time + F.lit(MICROSECOND), F.col("event_tm"), interval
            ),
            F.lit(0),
        )
        + 1
    )
    next_bucket = F.lead("first_mark", default=num_buckets + 1).over(
        Window.partitionBy(*SESSION_KEY).orderBy("first_mark")
    )
    snapshots = (
        with_trend(trades, minutes)
        .groupBy(*SESSION_KEY, first_bucket.alias("first_mark"))
        .agg(F.max(F.struct(*TRADE_ORDER, "trend")).alias("last"))
        .filter(F.col("first_mark") <= num_buckets)
        .withColumn("marks", F.sequence("first_mark", next_bucket - 1))
        .join(prior_closes(trades), list(SESSION_KEY))
    )
    grid = (
        trades.select("trade_dt", "exchange")
        .distinct()
        .withColumn("marks", F.sequence(F.lit(1), F.lit(num_buckets)))
    )
    price = F.col("last.trade_pr")
    close = F.col("close_pr")
    return (
        union_ticks(snapshots, grid)
        .withColumn("mark", F.explode("marks"))
        .groupBy(
            "trade_dt",
            "exchange",
            (open_time + F.lit(interval) * F.col("mark")).alias("mark_tm"),
        )
        .agg(
            F.count(price).alias("symbols"),
            F.count_if(price > close).alias("advancing"),
            F.count_if(price < close).alias("declining"),
            F.count_if(F.col("last.trend") > 0).alias("above_avg"),
            F.median(price / close).alias("median_ratio"),
        )
    )


def backtest_round_trips(
    quotes: DataFrame, trades: DataFrame, minutes: int = 30
) -> DataFrame:
    """Backtest buying one share after a trade above the moving average and selling after a trade below it.

    Returns one row per round trip. Orders fill at the next quote, buying at the ask and selling at the
    bid. The session's last quote never opens a position and closes any that is still open.
    ``total_profit`` is the exact cumulative profit within the session.
    """
    quotes = quotes.filter(has_session_and_time() & is_two_sided_quote()).select(
        *SESSION_KEY, *QUOTE_ORDER
    )
    is_buy = F.col("trend") > 0
    fill = F.struct("quote", "simultaneous", "cash")
    round_trips = _simulate_fills(quotes, trades, minutes).groupBy(
        *SESSION_KEY, "trip_nb"
    )
    round_trips = round_trips.agg(
        F.max(F.when(is_buy, fill)).alias("buy"),
        F.max(F.when(~is_buy, fill)).alias("sell"),
    )
    last_quotes = LookupTable(
        quotes.groupBy(*SESSION_KEY).agg(F.max(F.struct(*QUOTE_ORDER)).alias("last")),
        SESSION_KEY,
    )

    buy_quote = F.col("buy.quote")
    sell_quote = F.coalesce("sell.quote", "last")
    has_later_quote = (buy_quote.event_tm < F.col("last.event_tm")) | (
        F.col("buy.simultaneous") > 1
    )
    cash = F.coalesce("sell.cash", F.col("buy.cash") + to_price_units("last.bid_pr"))
    return (
        last_quotes.join(round_trips)
        .filter(has_later_quote)
        .select(
            *SESSION_KEY,
            "trip_nb",
            buy_quote.event_tm,
            buy_quote.ask_pr,
            sell_quote.event_tm,
            sell_quote.bid_pr,
            cash.cast("double")
        )
        .toDF(
            *SESSION_KEY,
            "trip_nb",
            "buy_tm",
            "buy_pr",
            "sell_tm",
            "sell_pr",
            "total_profit"
        )
        .withColumn("total_profit", F.col("total_profit") / PRICE_SCALE)
    )


def _simulate_fills(quotes: DataFrame, trades: DataFrame, minutes: int) -> DataFrame:
    """Return the quotes at which the trend changes sign, with the running buy count and ``cash`` balance.

    A position is open exactly when the last nonzero trend is positive, so no sequential replay is needed.
    Quotes with the same timestamp share a trend, and only the first of them can fill an order.
    """
    prices = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    trend = F.col("trend")
    add_trend = partial(with_trend, minutes=minutes)
    signals = asof_fill(
        quotes, prices, {"trend": trend}, allow_exact=False, prepare=add_trend
    ).filter(trend != 0)

    timeline = Timeline.measure(quotes, SESSION_KEY, "event_tm")
    first_quote = F.min(F.struct(*QUOTE_ORDER)).alias("quote")
    per_timestamp = timeline.collapse(
        signals,
        first_quote,
        F.count("*").alias("simultaneous"),
        F.max(trend).alias("trend"),
    )
    with_previous_trend = timeline.before(
        timeline.reusable(per_timestamp), {"previous": (latest, trend)}
    )
    fills = timeline.reusable(
        with_previous_trend.filter(trend != F.coalesce("previous", F.lit(-1)))
    )
    cash_flow = F.when(trend > 0, -to_price_units("quote.ask_pr")).otherwise(
        to_price_units("quote.bid_pr")
    )
    return timeline.through(
        fills,
        {
            "trip_nb": (F.sum, (trend > 0).cast("int")),
            "cash": (F.sum, to_decimal_units(cash_flow)),
        },
    )
