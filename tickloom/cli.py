"""Command-line interface: ``python -m tickloom <command>`` or ``spark-submit tickloom/__main__.py <command>``.

Every command that loads data is safe to rerun and exits with a non-zero status on
failure, so any scheduler can run and retry it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.records import union_ticks
from tickloom.plans.analytical import (
    load_analytical_day,
    rebuild_analytics,
    refresh_analytics,
)
from tickloom.plans.daily import STEPS, control_totals, run_day
from tickloom.plans.eod import compact_tables, merge_records, reload_day
from tickloom.plans.ingest import ingest_deliveries, ingest_pending_files
from tickloom.plans.restore import restore_store
from tickloom.queries.catalog import QUERIES
from tickloom.schema import FORMATS, RECORD_TYPES
from tickloom.session import build_session
from tickloom.sources.store import Store
from tickloom.sources.tick_data import SnapshotTickData
from tickloom.streaming.loading import stream_landing_files

Arguments = argparse.Namespace

_log = logging.getLogger(__name__)


def _run(store: Store, args: Arguments) -> None:
    """Run ingestion, the end-of-day load and the analytical load for a delivery date, and publish its indicators."""
    run_day(store, args.date, args.steps, args.run_id)
    _warn_if_in_memory_catalog(store.spark)


def _ingest(store: Store, args: Arguments) -> None:
    """Parse a delivery date's files and write them to the accepted store as a batch named after the date."""
    ingest_deliveries(store, args.date, args.formats)


def _ingest_new(store: Store, args: Arguments) -> None:
    """Ingest files not yet fully processed by this command, and print the batch name."""
    if batch := ingest_pending_files(store):
        print(batch)


def _eod_load(store: Store, args: Arguments) -> None:
    """Merge accepted records into the daily trade and quote tables."""
    records = store.read_accepted(RECORD_TYPES, args.batch)
    merge_records(store, records)
    if args.refresh_analytics:
        refresh_analytics(store, records)


def _reload(store: Store, args: Arguments) -> None:
    """Rebuild one date partition of the daily tables from its existing rows and all accepted record versions."""
    reload_day(store, store.read_accepted(RECORD_TYPES), args.day)
    if args.refresh_analytics:
        refresh_analytics(
            store,
            union_ticks(*(table.read([args.day]) for table in store.daily.values())),
        )


def _analytical_load(store: Store, args: Arguments) -> None:
    """Write one day of the analytical table, and publish its moving averages and prior closes in the catalog."""
    load_analytical_day(store, args.day)
    _warn_if_in_memory_catalog(store.spark)


def _backfill(store: Store, args: Arguments) -> None:
    """Rebuild the analytical table for a date range in one pass (all dates by default)."""
    rebuild_analytics(
        store,
        {
            day
            for day in store.quotes.days()
            if args.first <= (day or date.min) <= args.last
        },
    )


def _follow(store: Store, args: Arguments) -> None:
    """Run streaming jobs that ingest new landing files and keep the daily tables up to date."""
    stream_landing_files(store, args.interval, args.refresh_analytics)


def _compact(store: Store, args: Arguments) -> None:
    """Compact streaming deltas into their date partitions so that plain Parquet readers see them."""
    compact_tables(store)


def _totals(store: Store, args: Arguments) -> DataFrame:
    """Show the control totals of the trade, quote and analytical tables per day."""
    return control_totals(store).orderBy("trade_dt", ascending=False)


def _restore(store: Store, args: Arguments) -> None:
    """Restore a snapshot into an empty store."""
    restore_store(store, SnapshotTickData(store.spark, args.snapshot))


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a read-only query against a store or a snapshot."""
    return QUERIES[args.name](spark, args.data, **args.options)


def _warn_if_in_memory_catalog(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        _log.warning(
            "the catalog ends with this process; Store.attach_catalog() names the published tables again"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Ingest, correct and analyse stock trades and quotes."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_store_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.add_argument("store", help="root folder of the store; any Hadoop URI")
        command.set_defaults(action=handler)
        return command

    run = add_store_command("run", _run)
    run.add_argument(
        "--date",
        **date_kwargs,
        help="delivery date; by default everything in the store",
    )
    run.add_argument("--steps", nargs="+", choices=STEPS, default=STEPS)
    run.add_argument(
        "--run-id", help="a retry with the same id skips the steps that finished"
    )
    ingest = add_store_command("ingest", _ingest)
    ingest.add_argument("--date", **date_kwargs, help="delivery date; by default all")
    ingest.add_argument("--formats", nargs="+", choices=FORMATS, default=FORMATS)
    add_store_command("ingest-new", _ingest_new)
    eod_load = add_store_command("eod-load", _eod_load)
    eod_load.add_argument("--batch", help="batch of the accepted store; by default all")
    reload = add_store_command("reload", _reload)
    reload.add_argument("--day", **date_kwargs, required=True)
    add_store_command("analytical-load", _analytical_load).add_argument(
        "--day", **date_kwargs, required=True
    )
    backfill = add_store_command("backfill", _backfill)
    backfill.add_argument("--first", **date_kwargs, default=date.min)
    backfill.add_argument("--last", **date_kwargs, default=date.max)
    follow = add_store_command("follow", _follow)
    follow.add_argument(
        "--interval", help="such as '5 minutes'; by default catch up and stop"
    )
    for command in (eod_load, reload, follow):
        command.add_argument(
            "--refresh-analytics",
            action="store_true",
            help="also rebuild the affected analytics",
        )
    add_store_command("compact", _compact)
    add_store_command("restore", _restore).add_argument("--snapshot", required=True)
    totals = add_store_command("totals", _totals)

    commands.add_parser("queries", help="List the queries.")
    query = commands.add_parser(
        "query",
        help=_get_docstring_summary(_query),
        description=_get_docstring_summary(_query),
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'queries'"
    )
    query.add_argument("data", help="folder of a store or a snapshot")
    query.add_argument(
        "options", nargs="*", metavar="option=value", help="such as day=2020-08-06"
    )
    for command in (totals, query):
        command.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def _get_query_defaults(name: str) -> dict[str, object]:
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_query_options(name: str, raw_options: Sequence[str]) -> dict[str, object]:
    """Parse ``option=value`` strings into query keyword arguments, converting each to the type of its default."""
    converters = {
        date: date.fromisoformat,
        int: int,
        tuple: lambda text: tuple(text.split(",")),
    }
    defaults, options = _get_query_defaults(name), {}
    for option, _, value in (raw_option.partition("=") for raw_option in raw_options):
        if option not in defaults:
            raise ValueError(
                f"{name} has no option {option!r}; it has {', '.join(defaults) or 'none'}"
            )
        options[option] = converters[type(defaults[option])](value)
    return options


def _list_queries() -> None:
    for name, query in QUERIES.items():
        options = ", ".join(_get_query_defaults(name))
        print(
            f"{name}{f' [{options}]' if options else ''}\n    {_get_docstring_summary(query)}"
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using ``spark``, or a session with the library defaults if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        _list_queries()
        return
    if args.command == "query":
        try:
            args.options = _parse_query_options(args.name, args.options)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = spark or build_session(f"tickloom {args.command}")
    if args.command == "query":
        result = _query(spark, args)
    else:
        store = Store(spark, args.store)
        if args.command != "restore" and not store.exists():
            parser.error(f"{args.store} holds neither landed files nor tables")
        result = args.action(store, args)

    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
