"""Point-in-time trade indicators, computed only from the record versions a subscriber had already received.

Each arrival produces a new feed state for its session. The event-time high-water mark and the arrival time both
increase monotonically, so together they form a *stream position* that can be searched as a single ordering key.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROSECOND
from tickloom.functions.predicates import all_not_null
from tickloom.functions.prices import mean_price, to_decimal_units, to_price_units
from tickloom.operators.asof import asof_fill
from tickloom.operators.timeline import Timeline
from tickloom.schema import SESSION_KEY, TICK_KEY


def compute_feed_states(versions: DataFrame, minutes: int = 30) -> DataFrame:
    """Return the latest ``event_tm``, last ``trade_pr`` and moving average as of each trade version's ``arrival_tm``.

    A correction replaces its trade's price in ``mov_avg_pr`` from the time the correction arrives. A trade corrected
    to a null price is removed from the average, but its old price remains the last price until the next priced trade.
    """
    event_time = F.col("event_tm")
    arrival_time = F.col("arrival_tm")
    price = F.col("trade_pr")
    deduped = versions.groupBy(*TICK_KEY, "arrival_tm").agg(
        F.max(price).alias("trade_pr")
    )
    version_window = Window.partitionBy(*TICK_KEY).orderBy("arrival_tm")
    measures = {
        "units": F.coalesce(to_price_units(price), F.lit(0)),
        "trades": all_not_null("trade_pr").cast("int"),
    }
    deltas = deduped.withColumns(
        {
            name: value - F.lag(value, 1, 0).over(version_window)
            for name, value in measures.items()
        }
    )

    arrival_timeline = Timeline.measure(versions, SESSION_KEY, "arrival_tm")
    priced_trade = F.when(
        all_not_null("trade_pr"),
        F.struct(event_time, "event_seq_nb", arrival_time, price),
    )
    with_latest = arrival_timeline.through(
        arrival_timeline.reusable(deltas),
        {"front": (F.max, event_time), "last": (F.max, priced_trade)},
    )

    entry_pos = _stream_position(F.col("front"), arrival_time)
    expiry_pos = F.greatest(
        entry_pos,
        _stream_position(
            event_time + F.lit(timedelta(minutes=minutes) + MICROSECOND), F.lit(None)
        ),
    )
    window_events = with_latest.select(
        "*", F.posexplode(F.array(entry_pos, expiry_pos)).alias("leaves", "place")
    )
    position_timeline = Timeline.measure(
        _with_stream_position(versions), SESSION_KEY, "place"
    )
    sign = 1 - 2 * F.col("leaves")
    totals = {
        "span_units": (F.sum, to_decimal_units(sign * F.col("units"))),
        "span_trades": (F.sum, sign * F.col("trades")),
    }
    moving_avg = mean_price(F.col("span_units"), F.col("span_trades")).alias(
        "mov_avg_pr"
    )
    states = position_timeline.through(
        position_timeline.reusable(window_events), totals
    ).filter("leaves = 0")
    return states.select(
        *SESSION_KEY,
        F.col("front").alias("event_tm"),
        arrival_time,
        "last.trade_pr",
        moving_avg
    )


def with_point_in_time_indicators(
    quotes: DataFrame, states: DataFrame, closes: DataFrame
) -> DataFrame:
    """Add ``last_trade_pr``, ``last_mov_avg_pr`` and the session's ``close_pr`` from ``closes`` to every quote.

    Each quote is matched to the latest state from ``compute_feed_states`` that was available when the quote arrived
    and contains no trade with a later event time.
    """
    event_time = F.col("event_tm")
    high_water_mark = F.col("front")
    asof_arrival = asof_fill(
        quotes, states, {"front": event_time}, order=("arrival_tm", "event_tm")
    )
    with_position = asof_arrival.withColumn(
        "place",
        _stream_position(
            F.when(high_water_mark > event_time, event_time).otherwise(high_water_mark),
            F.col("arrival_tm"),
        ),
    )
    values = {
        "last_trade_pr": F.col("trade_pr"),
        "last_mov_avg_pr": F.col("mov_avg_pr"),
    }
    filled = asof_fill(
        with_position,
        _with_stream_position(states),
        values,
        order=["place"],
        opening=closes.select(*SESSION_KEY, "close_pr"),
    )
    return filled.drop("front", "place")


def _stream_position(high_water_mark: Column, arrival_time: Column) -> Column:
    return F.struct(
        high_water_mark.alias("front"),
        arrival_time.cast("timestamp_ntz").alias("arrival"),
    )


def _with_stream_position(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "place", _stream_position(F.col("event_tm"), F.col("arrival_tm"))
    )
