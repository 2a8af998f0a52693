"""End-of-day loads, daily table maintenance and end-to-end daily pipeline runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.closes import find_affected_days
from tickloom.operators.corrections import latest_at_cutoff
from tickloom.plans.analytical import published_trades
from tickloom.plans.daily import control_totals, run_day
from tickloom.plans.eod import (
    import_ticks,
    load_records,
    merge_records,
    migrate_quotes,
    reload_day,
)
from tickloom.plans.restore import restore_store
from tickloom.schema import FORMATS, TICK_KEY, TRADE, build_schema_ddl
from tickloom.sources.store import Store
from tickloom.sources.tables import get_partition_path, read_table
from tickloom.sources.tick_data import open_tick_data


def eod_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of every accepted record into empty daily tables, and read both back."""
    store = Store.scratch(spark)
    load_records(store, open_tick_data(spark, data_dir).accepted_records())
    return store.read_ticks("date")


def eod_load_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with the legacy deduplication rule, keeping all versions tied on the latest arrival time."""
    store = Store.scratch(spark)
    load_records(store, open_tick_data(spark, data_dir).accepted_records(), ties="keep")
    return store.read_ticks("tied_rows")


def eod_load_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records as of each day's 17:00 cutoff, flagging those superseded by a later arrival."""
    return latest_at_cutoff(open_tick_data(spark, data_dir).accepted_records())


def eod_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted records into the daily tables, labeling each row as inserted, updated or unchanged."""
    data = open_tick_data(spark, data_dir)
    store = Store.scratch(spark)
    load_records(store, data.ticks())
    merge_records(store, data.accepted_records(), track_actions=True)
    return store.read_ticks("action").fillna({"action": "unchanged"})


def day_reload(
    spark: SparkSession, data_dir: str, day: date = date(2020, 8, 5), attempts: int = 2
) -> DataFrame:
    """Reload one day's trades with corrections ``attempts`` times to simulate retries, and return the trade table."""
    data = open_tick_data(spark, data_dir)
    store = Store.scratch(spark)
    import_ticks(store, {TRADE: data.trades()})
    for _ in range(attempts):
        reload_day(store, data.accepted_records(), day, [TRADE])
    return store.trades.read().drop("date")


def quote_table_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the unpartitioned quote table to sorted date partitions, and return the reconciled control totals."""
    return migrate_quotes(
        Store.scratch(spark), open_tick_data(spark, data_dir).quotes()
    )


def affected_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded days to rebuild due to late-arriving records, including days whose prior close may change."""
    data = open_tick_data(spark, data_dir)
    return find_affected_days(data.accepted_records(), data.trades(), data.quotes())


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages for each delivery date in order, starting from an empty store. Return the analytical table."""
    store, delivery_dates = open_tick_data(spark, data_dir).deliveries(*FORMATS)
    for day in delivery_dates:
        run_day(store, day)
    return store.analytical.read()


def scheduled_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each delivery date in order, and return per-run snapshots of both catalog tables."""
    store, delivery_dates = open_tick_data(spark, data_dir).deliveries(*FORMATS)
    history_path = f"{store.root}/published"
    for day in delivery_dates:
        run_day(store, day)
        published_trades(spark).write.parquet(
            get_partition_path(history_path, day, "run_dt")
        )
    schema = f"run_dt date, published string, {build_schema_ddl((*TICK_KEY, 'trade_pr'))}, mov_avg_pr double"
    return read_table(spark, history_path, schema).select(
        "run_dt", "published", *TICK_KEY, "trade_pr", "mov_avg_pr"
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: backfill a store copy, stop between trades and quotes, resume, and return control totals."""
    store = Store.scratch(spark)
    restore_store(store, open_tick_data(spark, data_dir))
    run_day(store, None, steps=("ingest", "trades"), run_id="drill")
    run_day(store, None, run_id="drill")
    return control_totals(store)
