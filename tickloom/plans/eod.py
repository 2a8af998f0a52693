"""End-of-day load: write accepted records to the daily trade and quote tables."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from tickloom.operators.audits import quote_control_totals
from tickloom.operators.corrections import (
    latest_per_key,
    merge_versions,
    split_by_incoming_keys,
)
from tickloom.operators.records import project_records, union_ticks
from tickloom.operators.spreading import rebalance_duplicates
from tickloom.schema import RECORD_TYPES
from tickloom.session import materialize, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    Day,
    DatePartitionedTable,
    cluster_for_lookups,
    repartition_for_write,
    build_date_filter,
    count_rows_by_date,
)

_SYMBOL_TIME_KEY = ("symbol", "event_tm")


class TotalsMismatch(RuntimeError):
    """Raised when a rewritten table's control totals differ from those of its source."""


def load_records(store: Store, records: DataFrame, ties: str = "one") -> None:
    """Overwrite the date partitions present in ``records`` with the latest version of each record.

    Existing rows in these partitions are discarded, so ``records`` must be complete for them; use
    ``merge_records`` for late-arriving records. ``ties="keep"`` adds a ``tied_rows`` column to the tables.
    """

    def load(rec_type: str) -> None:
        table = store.daily[rec_type]
        versions = project_records(records, rec_type)
        table = table.with_columns("tied_rows") if ties == "keep" else table
        table.replace_days(
            repartition_for_write(
                latest_per_key(versions, ties=ties), count_rows_by_date(versions)
            )
        )

    run_concurrently(store.spark, load, RECORD_TYPES)


def merge_records(
    store: Store,
    records: DataFrame,
    rec_types: Collection[str] = RECORD_TYPES,
    track_actions: bool = False,
) -> None:
    """Upsert ``records`` into the daily tables, rewriting only the affected date partitions.

    The latest of each key's stored and incoming versions is kept, so merges are idempotent and
    order-independent. Keys without an incoming version are left unchanged, even if they have
    several rows. ``track_actions`` adds the ``action`` column from ``merge_versions`` to the
    rewritten partitions.
    """

    def merge(rec_type: str) -> None:
        table = store.daily[rec_type].with_columns("tied_rows")
        incoming = project_records(records, rec_type)
        table = table.with_columns("action") if track_actions else table
        if days := set(count_rows_by_date(incoming)):
            table.replace_days(_merge_partitions(table, incoming, days))

    run_concurrently(store.spark, merge, rec_types)


def _merge_partitions(
    table: DatePartitionedTable, incoming: DataFrame, days: set[Day]
) -> DataFrame:
    """Return the rows for ``days`` after merging ``incoming``. Existing partitions usually get only a few late rows."""
    existing_days = table.days() & days
    matched = unchanged = table.read(existing_days)
    if existing_days:
        matched, unchanged = split_by_incoming_keys(
            unchanged, incoming.filter(build_date_filter(existing_days))
        )
    # Shuffle existing and new days separately, or the few late records would be spread over one small file per task.
    day_groups = filter(None, (existing_days, days - existing_days))
    merged = merge_versions(matched, incoming)
    return union_ticks(
        *(
            repartition_for_write(merged.filter(build_date_filter(group)), group)
            for group in day_groups
        ),
        unchanged,
    )


def append_records(store: Store, records: DataFrame, compact_after: int = 64) -> None:
    """Upsert ``records`` with the same result as ``merge_records``, at a cost proportional to the input size.

    Records are appended as deltas. A partition is compacted only once it has ``compact_after`` deltas.
    """

    def append(rec_type: str) -> None:
        table = store.daily[rec_type]
        table.compact(table.append(project_records(records, rec_type)), compact_after)

    run_concurrently(store.spark, append, RECORD_TYPES)


def compact_tables(store: Store) -> None:
    """Compact all deltas into their date partitions, making them visible to plain Parquet readers."""
    run_concurrently(
        store.spark, lambda table: table.compact(table.days()), store.daily.values()
    )


def reload_day(
    store: Store,
    records: DataFrame,
    day: date,
    rec_types: Collection[str] = RECORD_TYPES,
) -> None:
    """Rebuild one date partition from its existing rows and the corrections in ``records``, deduplicated by key."""

    def reload(rec_type: str) -> None:
        table = store.daily[rec_type]
        corrections = project_records(records, rec_type).filter(
            build_date_filter([day])
        )
        table.replace_days(latest_per_key(table.read([day]).unionByName(corrections)))

    run_concurrently(store.spark, reload, rec_types)


def import_ticks(store: Store, ticks_by_type: Mapping[str, DataFrame]) -> None:
    """Copy previously loaded ticks, keyed by record type, into the daily tables without deduplicating."""

    def copy(rec_type: str) -> None:
        store.daily[rec_type].replace_days(
            repartition_for_write(
                rebalance_duplicates(ticks_by_type[rec_type], _SYMBOL_TIME_KEY)
            )
        )

    run_concurrently(store.spark, copy, ticks_by_type)


def migrate_quotes(store: Store, quotes: DataFrame) -> DataFrame:
    """Migrate an unpartitioned quote table into an empty store, then reconcile and return its daily totals."""
    store.quotes.replace_days(
        cluster_for_lookups(rebalance_duplicates(quotes, _SYMBOL_TIME_KEY))
    )
    totals = [
        quote_control_totals(df.select(*store.quotes.columns))
        for df in (store.quotes.read(), quotes)
    ]
    target_totals, source_totals = run_concurrently(store.spark, materialize, totals)
    if mismatches := set(target_totals.collect()) ^ set(source_totals.collect()):
        days = sorted({str(row["trade_dt"]) for row in mismatches})
        raise TotalsMismatch(f"quotes differ from their source on {days}")
    return target_totals.drop("checksum")
