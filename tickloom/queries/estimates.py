"""Queries based on sketches, sampling and ML models. Their results are evaluated on accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models.activity_forecast import forecast_trade_counts
from tickloom.models.correction_risk import predict_corrections
from tickloom.models.liquidity import assign_liquidity_tiers
from tickloom.models.quote_anomalies import score_quotes
from tickloom.models.trade_direction import predict_direction
from tickloom.operators.sketches import (
    estimate_distinct_counts,
    find_heavy_hitters,
    sample_per_symbol,
    estimate_spread_quantiles,
)
from tickloom.queries.analytical import RUN_DAY
from tickloom.sources.tick_data import open_tick_data


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate spread percentiles per exchange, for each day and for the whole history."""
    return estimate_spread_quantiles(open_tick_data(spark, data_dir).quotes())


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of records and symbols pending load, per exchange and day and in total."""
    return estimate_distinct_counts(open_tick_data(spark, data_dir).accepted_records())


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least 2% of all ticks."""
    return find_heavy_hitters(open_tick_data(spark, data_dir).ticks())


def quote_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 quotes per day and symbol, so illiquid symbols are equally represented."""
    return sample_per_symbol(open_tick_data(spark, data_dir).quotes())


def next_trade_direction(
    spark: SparkSession, data_dir: str, first_scored_day: date = date(2020, 8, 5)
) -> DataFrame:
    """Predict the probability at each quote time that the next trade is an uptick, training on earlier days."""
    data = open_tick_data(spark, data_dir)
    return predict_direction(data.quotes(), data.trades(), first_scored_day)


def correction_risk(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 8, 7),
    first_scored_day: date = date(2020, 8, 11),
) -> DataFrame:
    """Predict each new record's correction probability. Days before ``first_day`` lack original record versions."""
    records = (
        open_tick_data(spark, data_dir)
        .accepted_records()
        .filter(F.col("trade_dt") >= first_day)
    )
    return predict_corrections(records, first_scored_day)


def trade_count_forecast(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Forecast trade counts per symbol and half hour of ``day`` from earlier days, and return them with the actuals."""
    return forecast_trade_counts(open_tick_data(spark, data_dir).trades(), day)


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity tiers by quote frequency, spread and depth."""
    return assign_liquidity_tiers(open_tick_data(spark, data_dir).quotes())


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote by its deviation from the symbol's typical quotes."""
    data = open_tick_data(spark, data_dir)
    return score_quotes(data.quotes(), data.trades())
