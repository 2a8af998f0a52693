"""Data quality checks on the accepted records and the daily tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.audits import (
    summarize_accepted,
    arrival_delay_percentiles,
    find_format_mismatches,
    count_quality_issues,
)
from tickloom.operators.clipping import clip_outliers
from tickloom.operators.corrections import correction_totals, version_history
from tickloom.operators.coverage import (
    find_symbol_gaps,
    count_indicator_gaps,
    find_symbol_variants,
    find_feed_outages,
)
from tickloom.operators.moving import find_price_spikes
from tickloom.operators.tape import find_sequence_gaps, preview_trades
from tickloom.queries.analytical import RUN_DAY
from tickloom.sources.tables import build_date_filter
from tickloom.sources.tick_data import open_tick_data


def accepted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the accepted store by format, record type and trade date."""
    return summarize_accepted(open_tick_data(spark, data_dir).accepted())


def day_preview(spark: SparkSession, data_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Return the first 20 trades of ``day``."""
    return preview_trades(
        open_tick_data(spark, data_dir).trades().filter(build_date_filter([day]))
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history, with validity intervals, of records that have multiple arrival times."""
    return version_history(open_tick_data(spark, data_dir).accepted_records())


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the corrected record count and maximum price change per day, exchange and record type."""
    return correction_totals(open_tick_data(spark, data_dir).accepted_records())


def format_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched records between an exchange's CSV and JSON feeds for the same day."""
    return find_format_mismatches(open_tick_data(spark, data_dir).accepted_records())


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exchange's arrival latency and the number of records first received after the 17:00 cutoff."""
    return arrival_delay_percentiles(open_tick_data(spark, data_dir).accepted_records())


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence number ranges missing from the daily tables, for retransmission requests."""
    return find_sequence_gaps(open_tick_data(spark, data_dir).ticks())


def daily_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, nulls and implausible rows in the daily tables per record type and day."""
    return count_quality_issues(open_tick_data(spark, data_dir).ticks())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates more than 5% from the preceding moving average."""
    return find_price_spikes(open_tick_data(spark, data_dir).trades())


def bad_tick_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's price range after iteratively removing outlier trades until convergence."""
    return clip_outliers(open_tick_data(spark, data_dir).trades())


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible feed outages: gaps in an exchange's ticks lasting over five minutes, up to a full trading day."""
    return find_feed_outages(open_tick_data(spark, data_dir).ticks())


def symbol_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days with no ticks for a symbol, which explain missing prior closes."""
    return find_symbol_gaps(open_tick_data(spark, data_dir).ticks())


def symbol_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol variants (case, character width or whitespace) whose ticks fail to match their stock's indicators."""
    return find_symbol_variants(open_tick_data(spark, data_dir).ticks())


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes with a missing or stale (over 30 minutes old) last trade or no prior close, per day and exchange."""
    data = open_tick_data(spark, data_dir)
    return count_indicator_gaps(data.quotes(), data.trades())
