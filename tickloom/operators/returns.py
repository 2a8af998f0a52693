"""Half-hourly returns of quoted prices and their market betas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HALF_HOUR, slot_start
from tickloom.functions.predicates import all_not_null, is_two_sided_quote
from tickloom.functions.prices import twice_mid_units
from tickloom.operators.ranks import value_at_rank, with_ranks
from tickloom.operators.timeline import Timeline
from tickloom.schema import SYMBOL_DAY_KEY

# Variation in the mean return below this tolerance is treated as floating-point error.
_EPSILON = 1e-15


def half_hour_returns(quotes_df: DataFrame) -> DataFrame:
    """Compute the ``log_return`` of the median midpoint per symbol, day and half hour with quotes (``slot``).

    Each return is relative to the symbol's previous quoted half hour that day, so the first is null.
    The median is exact and prevents isolated bad quotes from counting as price moves.
    """
    key = (*SYMBOL_DAY_KEY, "slot")
    midpoints_df = quotes_df.filter(
        is_two_sided_quote() & all_not_null(*SYMBOL_DAY_KEY, "event_tm")
    ).select(
        *SYMBOL_DAY_KEY,
        slot_start(F.col("event_tm"), HALF_HOUR).alias("slot"),
        twice_mid_units().alias("mid")
    )
    timeline = Timeline.measure(midpoints_df, key, "mid")
    ranked_df = with_ranks(
        timeline.collapse(midpoints_df, F.count("*").alias("count")), timeline
    )
    group_size = F.col("group_size")
    twice_median = value_at_rank("mid", group_size / 2) + value_at_rank(
        "mid", (group_size + 1) / 2
    )
    levels_df = ranked_df.groupBy(*key).agg(twice_median.alias("level"))
    previous_level = F.lag("level").over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("slot")
    )
    return levels_df.select(
        *key, F.log(F.col("level") / previous_level).alias("log_return")
    )


def market_betas(returns_df: DataFrame, min_returns: int = 12) -> DataFrame:
    """Compute each symbol's beta and R-squared by least-squares regression on the mean return of all symbols."""
    returns_df = returns_df.filter(all_not_null("log_return"))
    market_df = returns_df.groupBy("trade_dt", "slot").agg(
        F.avg("log_return").alias("market")
    )
    has_variance = (F.max("log_return") > F.min("log_return")) & (
        F.max("market") - F.min("market") > _EPSILON
    )
    covariance = F.col("covariance")
    return (
        returns_df.join(market_df, ["trade_dt", "slot"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n"),
            has_variance.alias("varies"),
            F.covar_pop("log_return", "market").alias("covariance"),
            F.var_pop("log_return").alias("variance"),
            F.var_pop("market").alias("market_variance"),
        )
        .filter((F.col("n") >= min_returns) & F.col("varies"))
        .select(
            "symbol",
            "n",
            (covariance / F.col("market_variance")).alias("beta"),
            F.least(
                covariance**2 / (F.col("variance") * F.col("market_variance")),
                F.lit(1.0),
            ).alias("r_squared"),
        )
    )
