"""Analytical load: enrich quotes from the daily tables with trade indicators."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.predicates import any_of, has_session_and_time
from tickloom.operators.closes import LOOKBACK_DAYS, find_affected_days, prior_closes
from tickloom.operators.enrichment import INDICATORS, enrich_quotes
from tickloom.operators.moving import moving_average
from tickloom.operators.records import union_ticks
from tickloom.plans.eod import merge_records
from tickloom.schema import (
    LISTING_KEY,
    QUOTE_VALUE_COLUMNS,
    RECORD_KEY,
    TICK_KEY,
    TRADE,
)
from tickloom.session import materialize, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    Day,
    repartition_for_write,
    build_date_filter,
    count_rows_by_date,
)

MOVING_AVERAGE_TABLE = "trade_moving_avg"
PRIOR_CLOSE_TABLE = "prior_close"


def load_analytical_day(store: Store, day: date) -> None:
    """Write the analytical rows for ``day`` and publish its moving averages and prior closes to the catalog."""
    trades_with_average, closes = publish_indicators(store, day)
    store.analytical.replace_days(
        enrich_quotes(store.quotes.read([day]), trades_with_average, closes)
    )


def publish_indicators(store: Store, day: date) -> list[DataFrame]:
    """Overwrite the moving average and prior close catalog tables with the values for ``day`` and return both."""
    readers = {
        MOVING_AVERAGE_TABLE: _read_trades_with_average,
        PRIOR_CLOSE_TABLE: _read_prior_closes,
    }
    return run_concurrently(
        store.spark,
        lambda name: store.publish(readers[name](store, [day]), name),
        readers,
    )


def published_trades(spark: SparkSession) -> DataFrame:
    """Return the trades currently in the two catalog tables, with ``published`` identifying the source table."""
    closes = spark.table(PRIOR_CLOSE_TABLE).select(
        "close_dt", *LISTING_KEY, "close_tm", "close_seq_nb", "close_pr"
    )
    tables = {
        "moving_avg": spark.table(MOVING_AVERAGE_TABLE),
        "prior_close": closes.toDF(*TICK_KEY, "trade_pr"),
    }
    trades = union_ticks(
        *(table.withColumn("published", F.lit(name)) for name, table in tables.items())
    )
    return trades.select("published", *TICK_KEY, "trade_pr", "mov_avg_pr")


def rebuild_analytics(store: Store, days: Collection[Day]) -> None:
    """Rebuild the analytical partitions for ``days`` in one pass."""
    if days:
        store.analytical.replace_days(
            repartition_for_write(
                _enrich_from_store(store, store.quotes.read(days), days), days
            )
        )


def refresh_analytics(store: Store, merged: DataFrame) -> None:
    """Rebuild the days made stale by the ``merged`` records and backfill days that have quotes but no analytics."""
    missing_days = store.quotes.days() - store.analytical.days()
    rebuild_analytics(store, find_stale_days(store, merged) | missing_days)


def find_stale_days(store: Store, merged: DataFrame) -> set[Day]:
    """Return the published days that contain ``merged`` records or whose prior close is affected by them."""
    published_days = store.analytical.days()
    merged_days = set(count_rows_by_date(merged))
    dependent_days = {
        day
        for day in published_days - merged_days
        if merged_days & lookback_days([day])
    }
    if dependent_days:
        trades = store.trades.read(lookback_days(dependent_days)).filter(
            has_session_and_time()
        )
        affected = find_affected_days(
            merged.filter(has_session_and_time()),
            trades,
            store.quotes.read(dependent_days),
        )
        dependent_days = set(count_rows_by_date(affected.filter("close_affected")))
    return merged_days & published_days | dependent_days


def restate_analytics(store: Store, records: DataFrame) -> DataFrame:
    """Upsert the trades in ``records``, republish the affected days, and return the quotes that changed.

    Each returned quote has both its previously published indicators (``old_`` columns) and its new ones.
    """
    trades = records.filter(F.col("rec_type") == TRADE)
    merge_records(store, trades, [TRADE])
    stale_days = find_stale_days(store, trades)

    old_columns = (F.col(name).alias(f"old_{name}") for name in INDICATORS)
    published = store.analytical.read(stale_days).select(
        *RECORD_KEY, *QUOTE_VALUE_COLUMNS, *old_columns
    )
    restated = materialize(_enrich_from_store(store, published, stale_days))
    store.analytical.replace_days(repartition_for_write(restated, stale_days))

    has_changed = any_of(
        ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in INDICATORS
    )
    comparison_columns = (
        column for name in INDICATORS for column in (f"old_{name}", name)
    )
    return restated.filter(has_session_and_time() & has_changed).select(
        *TICK_KEY, *comparison_columns
    )


def lookback_days(days: Iterable[Day]) -> set[date]:
    """Return the dates in the prior-close lookback window of any of ``days``."""
    offsets = range(1, LOOKBACK_DAYS + 1)
    return {
        day - timedelta(days=offset)
        for day in days
        if day
        for offset in offsets
        if day.toordinal() > offset
    }


def _read_trades_with_average(store: Store, days: Collection[Day]) -> DataFrame:
    return moving_average(store.trades.read(days).select(*RECORD_KEY, "trade_pr"))


def _read_prior_closes(store: Store, days: Collection[Day]) -> DataFrame:
    return prior_closes(store.trades.read(lookback_days(days))).filter(
        build_date_filter(days)
    )


def _enrich_from_store(
    store: Store, quotes: DataFrame, days: Collection[Day]
) -> DataFrame:
    return enrich_quotes(
        quotes, store.trades.read(days), _read_prior_closes(store, days)
    )
