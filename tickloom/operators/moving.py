"""Indicators over a trailing time window.

Spark re-evaluates a sliding RANGE frame for every row, which is quadratic when trading is dense.
Instead, each trade is added to a running total when it enters the window and subtracted when it leaves,
so the cost is one sort. The totals are exact, so no rounding error accumulates over a long session.
"""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROSECOND, SECOND, slot_start
from tickloom.functions.predicates import (
    has_session_and_time,
    all_not_null,
    is_priced_trade,
    is_priced_and_sized_trade,
)
from tickloom.functions.prices import (
    exceeds_percent,
    mean_price,
    to_decimal_units,
    turnover_units,
    to_price_units,
)
from tickloom.operators.records import union_ticks
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import SESSION_KEY, SYMBOL_DAY_KEY, TICK_KEY

_ZERO_AGE = timedelta(0)


class _TrailingWindow(NamedTuple):
    """A window of trades whose age is between ``youngest`` and ``oldest``, inclusive."""

    oldest: timedelta
    youngest: timedelta = _ZERO_AGE

    def steps(self) -> dict[timedelta, int]:
        """Return the ages at which a trade enters (+1) and leaves (-1) the window."""
        return {self.youngest: 1, self.oldest + MICROSECOND: -1}


def _with_trailing_totals(
    trades: DataFrame,
    windows: Mapping[str, _TrailingWindow],
    event_time: Column,
    target_df: DataFrame | None = None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Add ``<window>_units`` and ``<window>_trades``, the sum and count of the session's prices in each window.

    The totals are added to the rows of ``target_df`` at their own event times if given, otherwise to the trades.
    """
    event_dfs = [
        _window_boundary_events(trades, windows, event_time, reads=target_df is None)
    ]
    if target_df is not None:
        event_dfs.append(
            target_df.withColumns({"_at": event_time, "_reads": F.lit(True)})
        )
    aggregations = {}
    for name in windows:
        step = F.when(to_price_units("trade_pr").isNotNull(), F.col(f"{name}_step"))
        aggregations |= {
            f"{name}_units": (
                F.sum,
                to_decimal_units(step * to_price_units("trade_pr")),
            ),
            f"{name}_trades": (F.sum, step),
        }
    if timeline is None or set(timeline.key) != set(SESSION_KEY):
        timeline = Timeline.measure(event_dfs, SESSION_KEY, "_at")
    totals = timeline.through(union_ticks(*event_dfs), aggregations)
    return totals.filter("_reads").select(
        *(trades if target_df is None else target_df).columns, *aggregations
    )


def _window_boundary_events(
    trades: DataFrame,
    windows: Mapping[str, _TrailingWindow],
    event_time: Column,
    reads: bool,
) -> DataFrame:
    """Emit each trade at its event time and whenever it enters or leaves a window, as indicated by ``<window>_step``.

    If ``reads`` is true, the row at the trade's event time is flagged to receive the totals.
    """
    steps = {name: window.steps() for name, window in windows.items()}
    events = [
        F.struct(
            (event_time + F.lit(age)).alias("_at"),
            F.lit(reads and age == _ZERO_AGE).alias("_reads"),
            *(F.lit(steps[name].get(age, 0)).alias(f"{name}_step") for name in windows),
        )
        for age in sorted({_ZERO_AGE}.union(*steps.values()))
    ]
    return trades.select("*", F.inline(F.array(*events)))


def _window_mean(window_name: str) -> Column:
    return mean_price(F.col(f"{window_name}_units"), F.col(f"{window_name}_trades"))


def moving_average(
    trades: DataFrame,
    minutes: int = 30,
    resolution: str = "micros",
    timeline: Timeline | None = None,
) -> DataFrame:
    """Add ``mov_avg_pr``, the mean price of the session's trades over the trailing ``minutes``.

    Both bounds are inclusive, and simultaneous trades are included in each other's windows. With
    ``resolution="seconds"``, timestamps are first truncated to seconds. Trades outside a session are dropped.
    Pass the ``timeline`` of an as-of join keyed by session to avoid sampling the trades again.
    """
    if resolution not in ("micros", "seconds"):
        raise ValueError(
            f"resolution must be 'micros' or 'seconds', not {resolution!r}"
        )
    event_time = (
        F.col("event_tm")
        if resolution == "micros"
        else slot_start(F.col("event_tm"), SECOND)
    )
    windows = {"span": _TrailingWindow(timedelta(minutes=minutes))}
    totals = _with_trailing_totals(
        trades.filter(has_session_and_time()), windows, event_time, timeline=timeline
    )
    return totals.select(*trades.columns, _window_mean("span").alias("mov_avg_pr"))


def with_trend(
    trades: DataFrame, minutes: int = 30, timeline: Timeline | None = None
) -> DataFrame:
    """Return the priced trades with ``trend``: 1 if above their moving average, -1 if below and 0 if equal."""
    windows = {"span": _TrailingWindow(timedelta(minutes=minutes))}
    totals = _with_trailing_totals(
        trades.filter(is_priced_trade()), windows, F.col("event_tm"), timeline=timeline
    )
    scaled_diff = to_decimal_units(to_price_units("trade_pr")) * F.col(
        "span_trades"
    ) - F.col("span_units")
    return totals.select(
        *trades.columns, F.signum(scaled_diff).cast("int").alias("trend")
    )


def moving_average_at(
    quotes: DataFrame, trades: DataFrame, minutes: int = 30
) -> DataFrame:
    """Add the ``trades`` count and ``mov_avg_pr`` over the trailing ``minutes`` as of each quote's event time."""
    prices = trades.filter(has_session_and_time() & all_not_null("trade_pr")).select(
        *SESSION_KEY, "event_tm", "trade_pr"
    )
    totals = _with_trailing_totals(
        prices,
        {"span": _TrailingWindow(timedelta(minutes=minutes))},
        F.col("event_tm"),
        quotes,
    )
    return totals.select(
        *quotes.columns,
        F.coalesce("span_trades", F.lit(0)).alias("trades"),
        _window_mean("span").alias("mov_avg_pr"),
    )


def find_price_spikes(
    trades: DataFrame, minutes: int = 30, percent: float = 5
) -> DataFrame:
    """Find trades that deviate by more than ``percent`` from the mean price of the ``minutes`` strictly before them."""
    prices = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    totals = _with_trailing_totals(
        prices,
        {"prior": _TrailingWindow(timedelta(minutes=minutes), MICROSECOND)},
        F.col("event_tm"),
    )
    scaled_deviation = F.abs(
        to_decimal_units(to_price_units("trade_pr")) * F.col("prior_trades")
        - F.col("prior_units")
    )
    return totals.filter(
        exceeds_percent(scaled_deviation, F.col("prior_units"), percent)
    ).select(
        *prices.columns, "prior_trades", _window_mean("prior").alias("prior_avg_pr")
    )


def find_crossovers(
    trades: DataFrame, short_minutes: int = 5, long_minutes: int = 30
) -> DataFrame:
    """Find the times at which the short moving average crosses the long one. Touching without crossing is ignored."""
    prices = trades.filter(is_priced_trade()).select(
        *SESSION_KEY, "event_tm", "trade_pr"
    )
    windows = {
        "short": _TrailingWindow(timedelta(minutes=short_minutes)),
        "long": _TrailingWindow(timedelta(minutes=long_minutes)),
    }
    scaled_diff = F.col("short_units") * F.col("long_trades") - F.col(
        "long_units"
    ) * F.col("short_trades")
    signal_columns = {
        "side": F.signum(scaled_diff),
        "short_avg_pr": _window_mean("short"),
        "long_avg_pr": _window_mean("long"),
    }
    signals = (
        _with_trailing_totals(prices, windows, F.col("event_tm"))
        .withColumns(signal_columns)
        .filter(F.col("side") != 0)
    )

    timeline = Timeline.measure(prices, SESSION_KEY, "event_tm")
    deduplicated = timeline.collapse(
        signals, *(F.max(name).alias(name) for name in signal_columns)
    )
    lagged_signals = timeline.before(
        timeline.reusable(deduplicated), {"previous_side": (latest, F.col("side"))}
    )
    direction = F.when(F.col("side") > 0, "up").otherwise("down")
    return lagged_signals.filter(F.col("side") != F.col("previous_side")).select(
        *SESSION_KEY,
        "event_tm",
        direction.alias("direction"),
        "short_avg_pr",
        "long_avg_pr",
    )


def moving_range(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute each symbol's volume, VWAP, high and low over the trailing ``minutes``, across all exchanges.

    A maximum cannot be updated by subtraction when a trade leaves the window. Instead, time is split into
    window-sized blocks, and each trade gets a copy (``_echo``) delayed by one window length. A trade's window
    then consists of the trades so far in its block (head) and the delayed copies remaining in that block (tail).
    """
    window_length = timedelta(minutes=minutes)
    is_delayed_copy = F.col("_echo")
    events = (
        trades.filter(is_priced_and_sized_trade())
        .select(
            *SYMBOL_DAY_KEY,
            "event_tm",
            "trade_pr",
            "trade_size",
            F.explode(F.lit([False, True])).alias("_echo"),
        )
        .withColumn(
            "event_tm",
            F.when(is_delayed_copy, F.col("event_tm") + F.lit(window_length)).otherwise(
                F.col("event_tm")
            ),
        )
        .withColumn("_block", slot_start(F.col("event_tm"), window_length))
    )
    measures = {
        "volume": (F.sum, F.col("trade_size")),
        "turnover": (F.sum, turnover_units()),
        "high": (F.max, F.col("trade_pr")),
        "low": (F.min, F.col("trade_pr")),
    }

    def build_aggregations(prefix: str, condition: Column) -> dict:
        return {
            f"{prefix}_{name}": (agg_func, F.when(condition, value))
            for name, (agg_func, value) in measures.items()
        }

    def window_total(name: str) -> Column:
        return F.col(f"head_{name}") + F.coalesce(f"tail_{name}", F.lit(0))

    timeline = Timeline.measure(events, (*SYMBOL_DAY_KEY, "_block"), "event_tm")
    tail_aggregates = (
        timeline.reversed()
        .through(events, build_aggregations("tail", is_delayed_copy))
        .filter(~is_delayed_copy)
    )
    output_columns = {
        "volume": window_total("volume"),
        "vwap": mean_price(window_total("turnover"), window_total("volume")),
        "high_pr": F.greatest("head_high", "tail_high"),
        "low_pr": F.least("head_low", "tail_low"),
    }
    window_aggregates = timeline.through(
        timeline.reusable(tail_aggregates), build_aggregations("head", ~is_delayed_copy)
    )
    deduplicated = timeline.collapse(
        window_aggregates,
        *(F.max(value).alias(name) for name, value in output_columns.items()),
    )
    return deduplicated.select(*SYMBOL_DAY_KEY, "event_tm", *output_columns)
