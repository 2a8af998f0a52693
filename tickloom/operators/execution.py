"""Trade classification, execution costs and quoted spreads, based on each exchange's prevailing quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_CLOSE,
    MARKET_OPEN,
    MICROSECOND,
    micros_between,
    trade_date_timestamp,
)
from tickloom.functions.predicates import (
    has_session_and_time,
    all_not_null,
    is_priced_trade,
    is_priced_and_sized_trade,
    is_two_sided_quote,
)
from tickloom.functions.prices import (
    mean_price,
    to_decimal_units,
    twice_mid_units,
    to_price_units,
)
from tickloom.operators.asof import asof_fill
from tickloom.operators.records import union_ticks
from tickloom.operators.tape import trade_sequence
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import QUOTE_ORDER, SESSION_KEY, TICK_KEY


def classify_sides(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each priced trade with the preceding valid quote and its ``side``, buy or sell.

    A trade above the midpoint is a buy and one below it is a sell (``basis`` quote). At the midpoint
    or without a quote, the tick test compares it with the last different trade price (``basis`` tick).
    """
    timeline, sequence = trade_sequence(trades)
    if timeline.is_cut:
        sequence = timeline.collapse(sequence)
    lagged_trades = timeline.reusable(
        timeline.before(sequence, {"previous_pr": (latest, F.col("trade.trade_pr"))})
    )
    price = F.col("trade_pr")
    # The last different price is the latest price or, if that equals the trade's price, the one it replaced.
    fill_columns = {
        "bid_pr": F.col("bid_pr"),
        "ask_pr": F.col("ask_pr"),
        "latest_pr": price,
        "replaced_pr": F.nullif("previous_pr", price),
    }
    history = union_ticks(
        quotes.filter(is_two_sided_quote()),
        lagged_trades.select(*SESSION_KEY, "trade.*", "previous_pr"),
    )
    priced_trades = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    matched = asof_fill(
        priced_trades,
        history,
        fill_columns,
        order=(*QUOTE_ORDER, "trade_pr"),
        allow_exact=False,
    )

    def infer_side(price_diff: Column) -> Column:
        return F.when(price_diff > 0, "buy").when(price_diff < 0, "sell")

    quote_test_side = infer_side(2 * to_price_units(price) - twice_mid_units())
    tick_test_side = infer_side(
        price - F.coalesce(F.nullif("latest_pr", price), "replaced_pr")
    )
    basis = F.when(quote_test_side.isNotNull(), "quote").when(
        tick_test_side.isNotNull(), "tick"
    )
    return matched.select(
        *priced_trades.columns,
        "bid_pr",
        "ask_pr",
        F.coalesce(quote_test_side, tick_test_side).alias("side"),
        basis.alias("basis"),
    )


def execution_costs(
    trades: DataFrame, quotes: DataFrame, horizon_minutes: int = 5
) -> DataFrame:
    """Compute each session's size-weighted effective spread and midpoint drift over the horizon, in basis points."""
    # Emit each quote twice: one microsecond later for the pre-trade midpoint, and one horizon
    # earlier for the post-trade midpoint. A single as-of join then finds both.
    is_later = F.col("is_later")
    time_offset = F.when(
        is_later, F.lit(-timedelta(minutes=horizon_minutes))
    ).otherwise(F.lit(MICROSECOND))
    shifted_quotes = (
        quotes.filter(is_two_sided_quote())
        .withColumn("is_later", F.explode(F.lit([False, True])))
        .withColumn("event_tm", F.col("event_tm") + time_offset)
    )
    midpoints = {
        "mid": F.when(~is_later, twice_mid_units()),
        "later_mid": F.when(is_later, twice_mid_units()),
    }
    matched = asof_fill(
        trades.filter(is_priced_and_sized_trade()),
        shifted_quotes,
        midpoints,
        order=QUOTE_ORDER,
    ).filter(all_not_null("mid"))

    def weighted_mean_deviation(twice_price: Column) -> Column:
        return F.sum(
            F.abs(twice_price - F.col("mid")) / F.col("mid") * F.col("trade_size")
        ) / F.sum("trade_size")

    return matched.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("trades"),
        (20_000 * weighted_mean_deviation(2 * to_price_units("trade_pr"))).alias(
            "effective_bps"
        ),
        (10_000 * weighted_mean_deviation(F.col("later_mid"))).alias("drift_bps"),
    )


def time_weighted_spreads(quotes: DataFrame) -> DataFrame:
    """Compute each session's time with a valid quote in regular hours, and its time-weighted average spread.

    Each quote contributes its change in spread multiplied by the time remaining until the close. These
    terms telescope to the time-weighted sum, so each quote needs only its predecessor.
    """
    quotes = quotes.filter(has_session_and_time())
    timeline = Timeline.measure(quotes, SESSION_KEY, "event_tm")
    prevailing_quotes = timeline.collapse(
        quotes, F.max(F.struct(*QUOTE_ORDER)).alias("quote")
    ).select(*SESSION_KEY, "quote.*")
    metrics = {
        "valid": F.when(is_two_sided_quote(), 1).otherwise(0),
        "spread": F.when(
            is_two_sided_quote(), to_price_units("ask_pr") - to_price_units("bid_pr")
        ).otherwise(0),
    }
    lagged_quotes = timeline.before(
        prevailing_quotes, {name: (latest, metric) for name, metric in metrics.items()}
    )
    market_close = trade_date_timestamp(MARKET_CLOSE)
    micros_to_close = micros_between(
        F.least(
            F.greatest("event_tm", trade_date_timestamp(MARKET_OPEN)), market_close
        ),
        market_close,
    )

    def time_weighted_sum(name: str) -> Column:
        return F.sum(
            to_decimal_units(metrics[name] - F.coalesce(name, F.lit(0)))
            * to_decimal_units(micros_to_close)
        )

    return (
        lagged_quotes.groupBy(*SESSION_KEY)
        .agg(
            time_weighted_sum("valid").cast("bigint").alias("quoted_us"),
            time_weighted_sum("spread").alias("spread"),
        )
        .filter(F.col("quoted_us") > 0)
        .select(
            *SESSION_KEY,
            "quoted_us",
            mean_price(F.col("spread"), F.col("quoted_us")).alias("avg_spread"),
        )
    )
