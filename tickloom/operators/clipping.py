"""Sigma clipping: iteratively remove outlier trades and report the remaining price range.

Trades at the same price are kept or removed together, so they are first aggregated to counts per
price level. A session's levels normally fit in one task, which iterates to convergence. Larger
sessions are clipped by iterative distributed aggregation, using the same exact arithmetic.
"""

from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.predicates import is_priced_trade
from tickloom.functions.prices import (
    PRICE_SCALE,
    mean_price,
    to_decimal_units,
    to_price_units,
)
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable, estimate_key_sizes
from tickloom.schema import SESSION_KEY
from tickloom.session import materialize, register_pickle_by_value
from tickloom.settings import get_heavy_key_rows

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "rounds int, kept bigint, removed bigint, mean_pr double, low_pr double, high_pr double"


def clip_outliers(trades: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Summarise each session after iteratively removing prices over ``n_sigma`` standard deviations from the mean."""
    prices = trades.where(is_priced_trade()).select(
        *SESSION_KEY, to_price_units("trade_pr").alias("price")
    )
    levels = prices.groupBy(*SESSION_KEY, "price").count()
    heavy_key_rows = get_heavy_key_rows(trades.sparkSession)
    if estimate_key_sizes([prices], SESSION_KEY).heaviest <= heavy_key_rows:
        return _clip_in_tasks(levels, n_sigma)
    levels = materialize(levels)
    level_counts = levels.groupBy(*SESSION_KEY).count()
    heavy_keys = LookupTable(
        level_counts.where(F.col("count") > heavy_key_rows).drop("count"), SESSION_KEY
    )
    return union_ticks(
        _clip_in_tasks(heavy_keys.join(levels, "anti"), n_sigma),
        _clip_in_passes(heavy_keys.join(levels, "semi"), n_sigma),
    )


def _clip_bounds(
    count: int, total: int, sum_squares: int, n_sigma: int
) -> tuple[int, int]:
    """Return the lowest and highest integer price within ``n_sigma`` of the mean, using exact integer arithmetic."""
    scaled_margin = isqrt(n_sigma**2 * (count * sum_squares - total**2))
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _clip_session(prices: list[int], counts: list[int], n_sigma: int) -> tuple:
    """Clip one session's price levels, which must be sorted ascending, and return a ``_RESULT_SCHEMA`` row."""
    left, right, iterations = 0, len(prices) - 1, 0
    kept_count = trade_count = sum(counts)
    total = sum(count * price for price, count in zip(prices, counts))
    sum_squares = sum(count * price**2 for price, count in zip(prices, counts))
    while True:
        low, high = _clip_bounds(kept_count, total, sum_squares, n_sigma)
        if low <= prices[left] and prices[right] <= high:
            mean = total / (kept_count * PRICE_SCALE)
            return (
                iterations,
                kept_count,
                trade_count - kept_count,
                mean,
                prices[left] / PRICE_SCALE,
                prices[right] / PRICE_SCALE,
            )
        iterations += 1
        while prices[left] < low or prices[right] > high:
            if prices[left] < low:
                outlier_index, left = left, left + 1
            else:
                outlier_index, right = right, right - 1
            kept_count -= counts[outlier_index]
            total -= counts[outlier_index] * prices[outlier_index]
            sum_squares -= counts[outlier_index] * prices[outlier_index] ** 2


def _clip_in_tasks(levels: DataFrame, n_sigma: int) -> DataFrame:
    @F.pandas_udf(_RESULT_SCHEMA)
    def clip(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _clip_session(p.tolist(), c.tolist(), n_sigma)
                for p, c in zip(prices, counts)
            ]
        )

    return (
        levels.groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("price", "count"))).alias("levels"))
        .select(*SESSION_KEY, clip("levels.price", "levels.count").alias("outcome"))
        .select(*SESSION_KEY, "outcome.*")
    )


def _moment_aggregates() -> list[Column]:
    price = to_decimal_units(F.col("price"))
    return [
        F.sum("count").alias("kept"),
        F.sum(price * F.col("count")).alias("total"),
        F.sum(price * price * F.col("count")).alias("squares"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]


def _clip_in_passes(levels: DataFrame, n_sigma: int) -> DataFrame:
    @F.pandas_udf("low bigint, high bigint")
    def compute_bounds(
        count: pd.Series, total: pd.Series, sum_squares: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _clip_bounds(*map(int, moments), n_sigma)
                for moments in zip(count, total, sum_squares)
            ]
        )

    converged = (F.col("range.low") <= F.col("low")) & (
        F.col("high") <= F.col("range.high")
    )
    state = levels.groupBy(*SESSION_KEY).agg(
        F.lit(0).alias("rounds"), F.sum("count").alias("traded"), *_moment_aggregates()
    )
    while True:
        state = materialize(
            state.withColumn("range", compute_bounds("kept", "total", "squares"))
        )
        bounds = state.where(~converged).select(
            *SESSION_KEY,
            (F.col("rounds") + 1).alias("rounds"),
            "traded",
            F.greatest("low", "range.low").alias("low"),
            F.least("high", "range.high").alias("high"),
        )
        if bounds.isEmpty():
            break
        remaining = (
            LookupTable(bounds, SESSION_KEY)
            .join(levels)
            .where(F.col("price").between(F.col("low"), F.col("high")))
        )
        state = union_ticks(
            state.where(converged),
            remaining.groupBy(*SESSION_KEY, "rounds", "traded").agg(
                *_moment_aggregates()
            ),
        )
    return state.select(
        *SESSION_KEY,
        "rounds",
        "kept",
        (F.col("traded") - F.col("kept")).alias("removed"),
        mean_price(F.col("total"), F.col("kept")).alias("mean_pr"),
        (F.col("low") / PRICE_SCALE).alias("low_pr"),
        (F.col("high") / PRICE_SCALE).alias("high_pr"),
    )
