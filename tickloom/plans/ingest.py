"""Ingest: parse text files from the landing zone into the accepted store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.paths import delivery_date
from tickloom.operators.audits import file_contents
from tickloom.operators.parsing import PARSERS
from tickloom.operators.records import union_formats
from tickloom.schema import FORMATS
from tickloom.session import run_concurrently
from tickloom.sources.landing import (
    list_delivery_dates,
    list_landing_files,
    read_files,
    read_landing,
)
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table

_LEDGER = "ingested_files"
_LEDGER_SCHEMA = "format string, source_file string, run_nb int, lines bigint, trades bigint, quotes bigint, rejected bigint"


def ingest_deliveries(
    store: Store, day: date | None = None, formats: Collection[str] = FORMATS
) -> None:
    """Ingest the files delivered on ``day``, or on all dates by default.

    Each date is written to the accepted store as a batch named after that date. A rerun overwrites the batch.
    """

    def ingest(delivery: tuple[str, date]) -> None:
        fmt, delivery_dt = delivery
        lines = read_landing(store.spark, store.landing_root, fmt, [delivery_dt])
        store.write_accepted(PARSERS[fmt](lines), fmt, delivery_dt.isoformat())

    deliveries = [
        (fmt, dt)
        for fmt in formats
        for dt in list_delivery_dates(store.spark, store.landing_root, fmt)
    ]
    run_concurrently(
        store.spark, ingest, [(fmt, dt) for fmt, dt in deliveries if day in (None, dt)]
    )


def ingested_files(store: Store) -> DataFrame:
    """Read the ``ingest_pending_files`` ledger, which lists each ingested file with its run number and row counts."""
    return read_table(store.spark, f"{store.root}/{_LEDGER}", _LEDGER_SCHEMA)


def ingest_pending_files(store: Store, last_day: date | None = None) -> str | None:
    """Ingest landing files not yet in the ledger. Return the new batch name, or None if there are no new files.

    A run is committed once its single ledger file is written. A run interrupted before that is retried
    with the same number, overwriting its partial output. Files delivered after ``last_day`` stay pending.
    """
    spark, ledger = store.spark, ingested_files(store)
    landing_files = union_formats(
        {fmt: list_landing_files(spark, store.landing_root, fmt) for fmt in FORMATS}
    )
    landing_files = (
        landing_files
        if last_day is None
        else landing_files.filter(delivery_date() <= last_day)
    )
    pending: dict[str, list[str]] = {}
    for source_file, fmt in landing_files.join(ledger, "source_file", "anti").collect():
        pending.setdefault(fmt, []).append(source_file)
    if not pending:
        return None

    run_nb = (ledger.agg(F.max("run_nb")).first()[0] or 0) + 1
    batch = f"run-{run_nb:06d}"

    def ingest(fmt: str) -> None:
        store.write_accepted(
            PARSERS[fmt](read_files(spark, store.landing_root, pending[fmt])),
            fmt,
            batch,
        )

    run_concurrently(spark, ingest, pending)
    entries = file_contents(store.read_accepted(batch=batch)).withColumn(
        "run_nb", F.lit(run_nb)
    )
    entries.repartition(1).write.parquet(f"{store.root}/{_LEDGER}", mode="append")
    return batch
