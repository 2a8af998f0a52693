"""Predict whether the next trade price will be higher than the last."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.predicates import (
    has_session_and_time,
    all_positive,
    is_priced_trade,
    is_two_sided_quote,
)
from tickloom.functions.prices import twice_mid_units, to_price_units
from tickloom.models.classifier import clip_to_limit, train_and_score
from tickloom.operators.asof import asof_fill
from tickloom.operators.moving import moving_average
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import (
    QUOTE_ORDER,
    QUOTE_VALUE_COLUMNS,
    SESSION_KEY,
    TICK_KEY,
    TRADE_ORDER,
)

_TRADE_COLUMNS = ("last_trade_pr", "last_mov_avg_pr", "next_trade_pr")


def predict_direction(
    quotes: DataFrame, trades: DataFrame, first_scored_day: date
) -> DataFrame:
    """Return the ``went_up`` label and probability ``p_up`` for quote times between two differently priced trades.

    Features use only the prevailing quote and trades at or before that time.
    """
    quotes = quotes.filter(has_session_and_time() & is_two_sided_quote()).select(
        *TICK_KEY, *QUOTE_VALUE_COLUMNS
    )
    prices = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    trade_values = {name: F.col(name) for name in _TRADE_COLUMNS}
    examples = (
        asof_fill(
            quotes,
            prices,
            trade_values,
            order=["event_tm"],
            prepare=_aggregate_by_trade_time,
        )
        .filter(F.col("next_trade_pr") != F.col("last_trade_pr"))
        .groupBy("event_tm", *SESSION_KEY)
        .agg(
            F.max(
                F.struct(*QUOTE_ORDER, "bid_size", "ask_size", *_TRADE_COLUMNS)
            ).alias("standing")
        )
        .select(*SESSION_KEY, "standing.*")
        .withColumn("went_up", F.col("next_trade_pr") > F.col("last_trade_pr"))
    )
    return train_and_score(
        examples,
        (*SESSION_KEY, "event_tm"),
        _features(),
        "went_up",
        first_scored_day,
        "p_up",
    )


def _aggregate_by_trade_time(trades: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per session and trade time with the last price, moving average and next trade price."""
    event_timeline = Timeline.measure(trades, SESSION_KEY, "event_tm")
    sort_key = F.struct(*TRADE_ORDER)
    aggregated = event_timeline.collapse(
        moving_average(trades, timeline=timeline),
        F.min(sort_key)["trade_pr"].alias("first_trade_pr"),
        F.max(sort_key)["trade_pr"].alias("last_trade_pr"),
        F.max("mov_avg_pr").alias("last_mov_avg_pr"),
    )
    with_next_price = event_timeline.reversed().before(
        event_timeline.reusable(aggregated),
        {"next_trade_pr": (latest, F.col("first_trade_pr"))},
    )
    # The session's last trade has no next price. Default to its own price so that later quotes yield no examples.
    return with_next_price.withColumn(
        "next_trade_pr", F.coalesce("next_trade_pr", "last_trade_pr")
    )


def _features() -> dict[str, Column]:
    # Mid price minus the last trade price, in half spreads.
    mid_offset = (twice_mid_units() - 2 * to_price_units("last_trade_pr")) / F.greatest(
        to_price_units("ask_pr") - to_price_units("bid_pr"), F.lit(1)
    )
    bid_size = F.col("bid_size").cast("double")
    ask_size = F.col("ask_size")
    return {
        "pull_within_quote": clip_to_limit(mid_offset, 1),
        "pull": clip_to_limit(mid_offset, 3),
        "outside_quote": F.when(F.abs(mid_offset) >= 1, F.signum(mid_offset)),
        "size_imbalance": F.when(
            all_positive("bid_size", "ask_size"),
            (bid_size - ask_size) / (bid_size + ask_size),
        ),
        "above_average": clip_to_limit(
            100 * F.log(F.col("last_trade_pr") / F.col("last_mov_avg_pr")), 1
        ),
    }
