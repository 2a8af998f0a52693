"""Ingestion of landing zone text files and data quality reports on their contents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.paths import delivery_columns
from tickloom.operators.audits import (
    json_keys_by_exchange,
    count_line_outcomes,
    rejects_by_delivery,
    find_duplicate_files,
)
from tickloom.operators.parsing import PARSERS
from tickloom.operators.records import union_ticks
from tickloom.plans.ingest import (
    ingest_deliveries,
    ingest_pending_files,
    ingested_files,
)
from tickloom.schema import ACCEPTED_COLUMNS, FORMATS
from tickloom.sources.landing import read_landing
from tickloom.sources.tick_data import TickData, open_tick_data


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files, store them by record type and quarantine malformed lines. Return one row per line."""
    return _ingest(spark, data_dir, "csv")


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON files, store them by record type and quarantine malformed lines. Return one row per line."""
    return _ingest(spark, data_dir, "json")


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the first delivery date, then the remaining dates, then rerun. Return the file ledger."""
    store, delivery_dates = open_tick_data(spark, data_dir).deliveries(*FORMATS)
    ingest_pending_files(store, last_day=next(delivery_dates, None))
    ingest_pending_files(store, last_day=max(delivery_dates, default=None))
    ingest_pending_files(store)
    return ingested_files(store)


def landing_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 8, 13),
    last_day: date = date(2020, 8, 16),
    exchanges: tuple[str, ...] = ("EASTX", "SOUTHX"),
) -> DataFrame:
    """Return raw lines and their source files for the given exchanges and inclusive delivery date range."""
    root = open_tick_data(spark, data_dir).landed_store(*FORMATS).landing_root
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    lines = union_ticks(
        *(read_landing(spark, root, fmt, days, exchanges) for fmt in FORMATS)
    )
    return lines.select(*delivery_columns(), "source_file", "value")


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by delivery and reason so that errors can be reported to the exchange."""
    return rejects_by_delivery(_parse_landed_lines(open_tick_data(spark, data_dir)))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each landing file's line count with its rejected, superseded and loaded counts."""
    data = open_tick_data(spark, data_dir)
    return count_line_outcomes(data.landed_lines(*FORMATS), _parse_landed_lines(data))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under different names."""
    return find_duplicate_files(open_tick_data(spark, data_dir).landed_lines(*FORMATS))


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON key's frequency and date range per exchange to detect schema drift."""
    return json_keys_by_exchange(open_tick_data(spark, data_dir).landed_lines("json"))


def _ingest(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    store = open_tick_data(spark, data_dir).landed_store(fmt)
    ingest_deliveries(store, formats=[fmt])
    return store.read_accepted().select(*ACCEPTED_COLUMNS)


def _parse_landed_lines(data: TickData) -> DataFrame:
    return union_ticks(*(PARSERS[fmt](data.landed_lines(fmt)) for fmt in FORMATS))
