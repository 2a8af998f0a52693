"""Trading summaries and signals computed from the loaded trades."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.bars import (
    regular_hours_bars,
    session_bars,
    session_risk,
    rollup_volume,
)
from tickloom.operators.closes import biggest_movers
from tickloom.operators.moving import find_crossovers, moving_range
from tickloom.operators.price_moves import find_significant_moves
from tickloom.operators.smoothing import exponential_moving_average
from tickloom.operators.trends import breadth, backtest_round_trips
from tickloom.sources.tick_data import open_tick_data


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low, close, volume and VWAP for each session."""
    return session_bars(open_tick_data(spark, data_dir).trades())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per day and exchange, ranked by close-to-close return."""
    return biggest_movers(open_tick_data(spark, data_dir).trades())


def gap_filled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all regular-hours five-minute bars per session, forward-filling empty bars with the last price."""
    return regular_hours_bars(open_tick_data(spark, data_dir).trades())


def moving_vwap_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-minute volume, VWAP, high and low for each symbol across all exchanges."""
    return moving_range(open_tick_data(spark, data_dir).trades())


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the times when the five-minute moving average crosses the 30-minute moving average."""
    return find_crossovers(open_tick_data(spark, data_dir).trades())


def intraday_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised volatility and maximum drawdown for each session."""
    return session_risk(open_tick_data(spark, data_dir).trades())


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and turnover by day, symbol and exchange, with each row's share of its parent's volume."""
    return rollup_volume(open_tick_data(spark, data_dir).trades())


def trade_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential moving average of each session's prices at every trade timestamp."""
    return exponential_moving_average(open_tick_data(spark, data_dir).trades())


def price_move_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a session's price moves at least 0.5% from the previous event's price."""
    return find_significant_moves(open_tick_data(spark, data_dir).trades())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each exchange's advancers, decliners and stocks above their moving average every five minutes."""
    return breadth(open_tick_data(spark, data_dir).trades())


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a trend-following strategy on the 30-minute moving average, trading at quoted prices."""
    data = open_tick_data(spark, data_dir)
    return backtest_round_trips(data.quotes(), data.trades())
