"""Market structure queries: trade and quote analysis, cross-exchange comparisons and return correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.consolidation import best_quotes, find_trade_throughs
from tickloom.operators.correlation import correlated_groups, correlated_pairs
from tickloom.operators.execution import (
    classify_sides,
    execution_costs,
    time_weighted_spreads,
)
from tickloom.operators.returns import half_hour_returns, market_betas
from tickloom.operators.tape import interleave_ticks
from tickloom.sources.tick_data import open_tick_data


def tick_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave quotes and trades into one sequentially numbered tape per session for replay."""
    data = open_tick_data(spark, data_dir)
    return interleave_ticks(data.trades(), data.quotes())


def trade_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trade to the prevailing quote and classify it as a buy or a sell."""
    data = open_tick_data(spark, data_dir)
    return classify_sides(data.trades(), data.quotes())


def execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective spread and five-minute post-trade midpoint drift for each session."""
    data = open_tick_data(spark, data_dir)
    return execution_costs(data.trades(), data.quotes())


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's average spread during regular trading hours, weighted by quote duration."""
    return time_weighted_spreads(open_tick_data(spark, data_dir).quotes())


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid and offer across all exchanges for each symbol and quote timestamp."""
    return best_quotes(open_tick_data(spark, data_dir).quotes())


def trade_throughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades made at a worse price than another exchange had quoted within the last minute."""
    data = open_tick_data(spark, data_dir)
    return find_trade_throughs(data.trades(), data.quotes())


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose half-hourly returns have a correlation of at least 0.6."""
    return correlated_pairs(half_hour_returns(open_tick_data(spark, data_dir).quotes()))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by strongly correlated returns."""
    return correlated_groups(
        half_hour_returns(open_tick_data(spark, data_dir).quotes())
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's market beta from half-hourly returns."""
    return market_betas(half_hour_returns(open_tick_data(spark, data_dir).quotes()))
