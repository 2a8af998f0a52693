"""Trade aggregations per session, bar or time bucket.

Trades are aggregated first, so window functions run over bars. The number of bars per session is
bounded by the session's duration, regardless of trading volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_CLOSE,
    MARKET_OPEN,
    trade_date_timestamp,
    slot_start,
    time_buckets_between,
)
from tickloom.functions.predicates import (
    all_positive,
    all_not_null,
    is_priced_trade,
    is_priced_and_sized_trade,
)
from tickloom.functions.prices import PRICE_SCALE, mean_price, turnover_units
from tickloom.schema import SESSION_KEY, TRADE_ORDER

BAR_PRICES = ("open_pr", "high_pr", "low_pr", "close_pr")


def bar_aggregates() -> list[Column]:
    """Return OHLCV and trade count aggregates over trades with a positive price and size."""
    is_valid = all_positive("trade_pr", "trade_size")
    trade = F.when(is_valid, F.struct(*TRADE_ORDER))
    price = F.when(is_valid, F.col("trade_pr"))
    return [
        F.min(trade)["trade_pr"].alias("open_pr"),
        F.max(price).alias("high_pr"),
        F.min(price).alias("low_pr"),
        F.max(trade)["trade_pr"].alias("close_pr"),
        F.count_if(is_valid).alias("trades"),
        F.sum(F.when(is_valid, F.col("trade_size"))).alias("volume"),
    ]


def session_bars(trades: DataFrame) -> DataFrame:
    """Build one bar per session, including its volume-weighted average price (VWAP)."""
    vwap = mean_price(F.sum(turnover_units()), F.sum("trade_size"))
    return (
        trades.filter(is_priced_and_sized_trade())
        .groupBy(*SESSION_KEY)
        .agg(*bar_aggregates(), vwap.alias("vwap"))
    )


def regular_hours_bars(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Build every bar from market open to close per session, forward-filling empty bars with the last price."""
    bar_width = timedelta(minutes=minutes)
    bar_count, remainder = divmod(MARKET_CLOSE - MARKET_OPEN, bar_width)
    if remainder:
        raise ValueError(f"bars of {minutes} minutes do not divide the regular hours")
    open_time = trade_date_timestamp(MARKET_OPEN)
    event_time = F.col("event_tm")
    # Pre-market trades go to index -1 and after-hours trades to index bar_count.
    bar_index = F.when(event_time < open_time, -1).otherwise(
        F.least(
            time_buckets_between(open_time, event_time, bar_width), F.lit(bar_count)
        )
    )
    sparse_bars = (
        trades.filter(is_priced_and_sized_trade())
        .groupBy(bar_index.alias("bar"), *SESSION_KEY)
        .agg(*bar_aggregates())
    )

    # Explode each non-empty bar to fill the gap up to the next one; the first also fills the leading gap.
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("bar")
    fill_bounds = {
        "first": F.when(F.row_number().over(session_window) == 1, -1).otherwise(
            F.col("bar")
        ),
        "last": F.coalesce(F.lead("bar").over(session_window) - 1, F.lit(bar_count)),
    }
    grid = sparse_bars.withColumns(fill_bounds).withColumn(
        "place", F.explode(F.sequence("first", "last"))
    )
    has_trades = F.col("place") == F.col("bar")
    is_forward_filled = F.col("place") > F.col("bar")
    return grid.filter(F.col("place").between(0, bar_count - 1)).select(
        *SESSION_KEY,
        (open_time + F.lit(bar_width) * F.col("place")).alias("bar_start"),
        *(
            F.when(has_trades, F.col(name))
            .when(is_forward_filled, F.col("close_pr"))
            .alias(name)
            for name in BAR_PRICES
        ),
        *(
            F.when(has_trades, F.col(name)).otherwise(0).alias(name)
            for name in ("trades", "volume")
        ),
    )


def session_risk(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute realised volatility and maximum drawdown per session from each non-empty time bucket's last price."""
    bucket_start = slot_start(F.col("event_tm"), timedelta(minutes=minutes))
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    price = F.col("price")
    peak = F.max("price").over(session_window)
    return (
        trades.filter(is_priced_trade())
        .groupBy(bucket_start.alias("slot"), *SESSION_KEY)
        .agg(F.max(F.struct(*TRADE_ORDER))["trade_pr"].alias("price"))
        .withColumns(
            {
                "change": F.log(price / F.lag(price).over(session_window)),
                "drawdown": (peak - price) / peak,
            }
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("slots"),
            F.sqrt(F.sum(F.col("change") ** 2)).alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def rollup_volume(trades: DataFrame) -> DataFrame:
    """Roll up trade count, volume and turnover by day, symbol and exchange, with all subtotals.

    ``depth`` is the number of grouping columns, and ``share`` is the fraction of the parent group's volume.
    """
    sessions = (
        trades.filter(
            all_not_null(*SESSION_KEY) & all_positive("trade_pr", "trade_size")
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("trades"),
            F.sum("trade_size").alias("volume"),
            F.sum(turnover_units()).alias("units"),
        )
    )
    totals = sessions.rollup(*SESSION_KEY).agg(
        (len(SESSION_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
        (F.sum("units").cast("double") / PRICE_SCALE).alias("turnover"),
    )
    parent_key = (
        F.when(F.col("depth") > depth, F.col(name))
        for depth, name in enumerate(SESSION_KEY[:-1], 1)
    )
    share = F.col("volume") / F.sum("volume").over(
        Window.partitionBy("depth", *parent_key)
    )
    return totals.select(
        "depth", *SESSION_KEY, "trades", "volume", "turnover", share.alias("share")
    )


def activity_aggregates() -> list[Column]:
    """Return aggregates for first and last trade time, trade count and volume (positive sizes only)."""
    return [
        F.min("event_tm").alias("first_tm"),
        F.max("event_tm").alias("last_tm"),
        F.count("*").alias("trades"),
        F.sum(F.greatest("trade_size", F.lit(0))).alias("volume"),
    ]


def sessionize_bursts(buckets: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group trading activity into bursts separated by gaps longer than ``max_gap``.

    ``buckets`` holds the ``activity_aggregates`` per session and time bucket (``slot``). Each
    bucket must be ``max_gap`` wide, so that it cannot contain a longer gap.
    """
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    gap = F.col("first_tm") - F.lag("last_tm").over(session_window)
    return (
        buckets.withColumn("resumes", gap > F.lit(max_gap))
        .withColumn("burst", F.count_if("resumes").over(session_window))
        .groupBy(*SESSION_KEY, "burst")
        .agg(
            F.min("first_tm").alias("first_tm"),
            F.max("last_tm").alias("last_tm"),
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
        )
        .drop("burst")
    )
