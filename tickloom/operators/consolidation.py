"""Consolidated best bid and offer (BBO) per symbol across exchanges.

The exchanges that quote a symbol are its venues, numbered in name order. Each venue's prevailing
quote is held in a few columns that are forward-filled per symbol and day, so one sort covers all
venues and no tick-to-tick join is needed.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROSECOND
from tickloom.functions.predicates import (
    has_session_and_time,
    all_positive,
    is_priced_trade,
)
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import LISTING_KEY, SYMBOL_DAY_KEY, TICK_KEY, TRADE_VALUE_COLUMNS
from tickloom.session import materialize

# A symbol with more venues than this takes several passes, which bounds the width of a row.
_VENUES_PER_PASS = 24
_TIE_BREAK = ("event_seq_nb", "bid_pr", "ask_pr")


class _BookSide(NamedTuple):
    """One side of the order book. ``nothing`` is the sentinel for a missing price and ranks worse than any price."""

    name: str
    best_of: Callable[..., Column]
    nothing: float

    @property
    def best(self) -> str:
        """The name of the column that holds the best price found so far."""
        return f"_best_{self.name}"

    def offer(self) -> Column:
        """Return the quote's price on this side, or the sentinel if it is null or non-positive."""
        return F.when(
            all_positive(f"{self.name}_pr"), F.col(f"{self.name}_pr")
        ).otherwise(self.nothing)

    def best_price(self) -> Column:
        """Return the best price, or null if there is none."""
        return F.nullif(self.best, F.lit(self.nothing))


_BID = _BookSide("bid", F.greatest, -math.inf)
_ASK = _BookSide("ask", F.least, math.inf)

# Maps each venue number to the fields of its prevailing quote.
_Book = Mapping[int, Mapping[str, Column]]


def best_quotes(quotes: DataFrame) -> DataFrame:
    """Return the best prevailing bid and ask, and their exchanges, at each of a symbol's quote times.

    An exchange's quote stays in effect until its next one. A null or non-positive price means no
    quote on that side. Ties for the best price go to the exchange whose name sorts first.
    """

    def update_best(df: DataFrame, side: _BookSide, book: _Book) -> DataFrame:
        exchange_column = f"{side.name}_exchange"
        new_best = F.col("_new_best")
        prices = [F.col(side.best), *(quote[side.name] for quote in book.values())]
        exchanges = [
            F.col(exchange_column),
            *(quote["exchange"] for quote in book.values()),
        ]
        best_exchange = F.coalesce(
            *(
                F.when(price == new_best, exchange)
                for price, exchange in zip(prices, exchanges)
            )
        )
        best_columns = {
            exchange_column: F.when(new_best != side.nothing, best_exchange),
            side.best: new_best,
        }
        return (
            df.withColumn("_new_best", side.best_of(*prices))
            .withColumns(best_columns)
            .drop("_new_best")
        )

    updates = quotes.filter(has_session_and_time()).select(
        *TICK_KEY, "bid_pr", "ask_pr"
    )
    timeline = Timeline.measure(updates, SYMBOL_DAY_KEY, "event_tm")
    ticks = updates.withColumns(
        dict.fromkeys(("bid_exchange", "ask_exchange"), F.lit(None).cast("string"))
    )
    fields = {"bid": _BID.offer(), "ask": _ASK.offer(), "exchange": F.col("exchange")}
    ticks_with_bbo = _with_best_prices(
        ticks, updates, timeline, fields, _TIE_BREAK, update_best
    )

    bid = _BID.best_price().alias("best_bid_pr")
    ask = _ASK.best_price().alias("best_ask_pr")
    bbo = F.struct(bid, "bid_exchange", ask, "ask_exchange")
    snapshots = timeline.collapse(
        ticks_with_bbo, F.max_by(bbo, F.struct(*_TIE_BREAK)).alias("best")
    )
    is_crossed = F.coalesce(
        F.col("best.best_bid_pr") > F.col("best.best_ask_pr"), F.lit(False)
    )
    return snapshots.select(
        *SYMBOL_DAY_KEY, "event_tm", "best.*", is_crossed.alias("crossed")
    )


def find_trade_throughs(
    trades: DataFrame, quotes: DataFrame, max_age_seconds: int = 60
) -> DataFrame:
    """The trades priced below a fresh bid or above a fresh ask that another exchange showed just before."""

    def update_best(df: DataFrame, side: _BookSide, book: _Book) -> DataFrame:
        fresh_away_prices = (
            F.when(
                (F.col("event_tm") <= quote["fresh_until"])
                & ~F.col("_venue").eqNullSafe(venue),
                quote[side.name],
            )
            for venue, quote in book.items()
        )
        return df.withColumn(side.best, side.best_of(side.best, *fresh_away_prices))

    priced_trades = trades.filter(is_priced_trade()).select(
        *TICK_KEY, *TRADE_VALUE_COLUMNS
    )
    updates = quotes.filter(has_session_and_time()).select(
        *TICK_KEY, "bid_pr", "ask_pr"
    )
    tick_dfs = [
        priced_trades.withColumns({"_at": F.col("event_tm"), "_is_trade": F.lit(True)}),
        updates.withColumns(
            {"_at": F.col("event_tm") + F.lit(MICROSECOND), "_is_trade": F.lit(False)}
        ),
    ]
    timeline = Timeline.measure(tick_dfs, SYMBOL_DAY_KEY, "_at")
    fresh_until = F.col("event_tm") + F.lit(timedelta(seconds=max_age_seconds))
    fields = {"bid": _BID.offer(), "ask": _ASK.offer(), "fresh_until": fresh_until}
    quote_fields = {
        name: F.when(~F.col("_is_trade"), value) for name, value in fields.items()
    }
    ticks_with_bbo = _with_best_prices(
        union_ticks(*tick_dfs),
        updates,
        timeline,
        quote_fields,
        ("_is_trade", *_TIE_BREAK),
        update_best,
    )

    return ticks_with_bbo.filter(
        (F.col("trade_pr") < F.col(_BID.best)) | (F.col("trade_pr") > F.col(_ASK.best))
    ).select(
        *priced_trades.columns,
        _BID.best_price().alias("away_bid_pr"),
        _ASK.best_price().alias("away_ask_pr"),
    )


def _with_best_prices(
    ticks: DataFrame,
    quotes: DataFrame,
    timeline: Timeline,
    fields: Mapping[str, Column],
    tie_break: Sequence[str],
    update_best: Callable[[DataFrame, _BookSide, _Book], DataFrame],
) -> DataFrame:
    """Add the best bid and ask to ``ticks`` by forward-filling each venue's ``fields`` and applying ``update_best``."""
    venue_number = F.row_number().over(Window.partitionBy("symbol").orderBy("exchange"))
    venues = LookupTable(
        quotes.select(*LISTING_KEY).distinct().withColumn("_venue", venue_number),
        LISTING_KEY,
    )
    all_venues = range(1, 1 + (venues.table.agg(F.max("_venue")).first()[0] or 0))

    initial_best = {side.best: F.lit(side.nothing) for side in (_BID, _ASK)}
    df = venues.join(ticks, "left").withColumns(
        {f"_{name}": value for name, value in fields.items()} | initial_best
    )
    for start in range(0, len(all_venues), _VENUES_PER_PASS):
        venue_batch = all_venues[start : start + _VENUES_PER_PASS]
        fill_aggregates = {
            f"_{name}_{venue}": (
                latest,
                F.when(F.col("_venue") == venue, F.col(f"_{name}")),
            )
            for venue in venue_batch
            for name in fields
        }
        book = {
            venue: {name: F.col(f"_{name}_{venue}") for name in fields}
            for venue in venue_batch
        }
        df = timeline.through(
            materialize(df) if start else df, fill_aggregates, tie_break
        )
        df = update_best(update_best(df, _BID, book), _ASK, book).drop(*fill_aggregates)
    return df
