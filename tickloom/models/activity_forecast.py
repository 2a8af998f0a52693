"""Forecast trade counts per symbol and half-hour bucket.

The forecast is the symbol's daily level multiplied by the bucket's share of daily trades. Both are
estimated from prior days only, with exponentially decaying weights.
"""

from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HALF_HOUR,
    MARKET_CLOSE,
    MARKET_OPEN,
    trade_date_timestamp,
    time_buckets_between,
)
from tickloom.functions.predicates import all_not_null
from tickloom.session import materialize

_SLOTS = range((MARKET_CLOSE - MARKET_OPEN) // HALF_HOUR)
# Prior strength: at this many trades, a symbol's intraday profile has the same weight as the market's.
_SHAPE_PRIOR_TRADES = 5_000
_MIN_WEIGHT = 1e-12


class _MarketProfile(NamedTuple):
    """Decay ``weights`` of prior trading days, keyed by age in days, and each bucket's share of daily trades."""

    weights: dict[int, float]
    shape: list[float]

    def weight_of(self, age: Column) -> Column:
        """Return the weight of the day at ``age``, or null for the forecast day."""
        return self._by_age(list(self.weights.values()))[age]

    def weight_since(self, age: Column) -> Column:
        """Return the cumulative weight of the day at ``age`` and all later trading days."""
        return self._by_age(list(accumulate(self.weights.values())))[age]

    def _by_age(self, values: list[float]) -> Column:
        return F.map_from_arrays(F.lit(list(self.weights)), F.lit(values))


def forecast_trade_counts(
    trades: DataFrame, day: date, half_life_days: float = 7
) -> DataFrame:
    """Return ``actual`` and ``forecast`` trade counts per symbol and half hour of the regular session on ``day``.

    Symbols without history are excluded. The daily level averages over all trading days since a symbol's first trade,
    including days on which it had no trades. Its intraday profile is shrunk towards the market-wide profile.
    """
    counts = materialize(_half_hour_counts(trades, day))
    market_profile = _fit_market_profile(counts, half_life_days)

    weighted_count = market_profile.weight_of(F.col("age")) * F.col("count")
    symbol_stats = counts.groupBy("symbol").agg(
        F.sum(weighted_count).alias("traded"),
        market_profile.weight_since(F.max("age")).alias("days_listed"),
        _sum_per_slot(weighted_count).alias("history"),
        _sum_per_slot(F.when(F.col("age") == 0, F.col("count"))).alias("actuals"),
    )

    slot, total = F.col("slot"), F.col("traded")
    prior = _SHAPE_PRIOR_TRADES * F.get(F.lit(market_profile.shape), slot)
    level = total / F.col("days_listed")
    share = (F.get("history", slot) + prior) / (total + _SHAPE_PRIOR_TRADES)
    slot_start = (
        F.lit(day).cast("timestamp_ntz") + F.lit(MARKET_OPEN) + F.lit(HALF_HOUR) * slot
    )
    return (
        symbol_stats.filter(all_not_null("traded"))
        .select("*", F.posexplode("actuals").alias("slot", "actual"))
        .select(
            "symbol",
            slot_start.alias("slot_start"),
            "actual",
            (level * share).alias("forecast"),
        )
    )


def _half_hour_counts(trades: DataFrame, day: date) -> DataFrame:
    """Count regular-hours trades through ``day`` by symbol, ``age`` in days and half-hour ``slot``."""
    event_time = F.col("event_tm")
    open_time = trade_date_timestamp(MARKET_OPEN)
    age = F.datediff(F.lit(day), "trade_dt")
    slot = time_buckets_between(open_time, event_time, HALF_HOUR)
    return (
        trades.filter(all_not_null("symbol") & (F.col("trade_dt") <= day))
        .filter(
            (event_time >= open_time)
            & (event_time < trade_date_timestamp(MARKET_CLOSE))
        )
        .groupBy("symbol", age.alias("age"), slot.alias("slot"))
        .count()
    )


def _fit_market_profile(counts: DataFrame, half_life_days: float) -> _MarketProfile:
    """Fit the market-wide profile on the driver, collecting at most one row per prior day and half hour."""
    totals = (
        counts.filter(F.col("age") > 0).groupBy("age", "slot").sum("count").collect()
    )
    ages = sorted({age for age, _, _ in totals}) or [1]
    weights = {
        age: max(0.5 ** ((age - ages[0]) / half_life_days), _MIN_WEIGHT) for age in ages
    }
    slot_totals = [0.0 for _ in _SLOTS]
    for age, slot, count in totals:
        slot_totals[slot] += weights[age] * count
    return _MarketProfile(
        weights, [slot_total / (sum(slot_totals) or 1) for slot_total in slot_totals]
    )


def _sum_per_slot(value: Column) -> Column:
    """Build an aggregate expression that sums ``value`` into an array with one element per half hour."""
    return F.array(
        *(
            F.coalesce(F.sum(F.when(F.col("slot") == slot, value)), F.lit(0))
            for slot in _SLOTS
        )
    )
