"""Daily pipeline: ingest, end-of-day load and analytical load, in that order.

Every step reads its input from tables and is idempotent, so an interrupted run can be recovered
by rerunning it.
"""

import logging
from collections.abc import Collection
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.predicates import all_not_null
from tickloom.operators.records import union_ticks
from tickloom.plans.analytical import publish_indicators, refresh_analytics
from tickloom.plans.eod import merge_records
from tickloom.plans.ingest import ingest_deliveries
from tickloom.schema import QUOTE, RECORD_TYPES, TRADE
from tickloom.session import run_concurrently
from tickloom.sources.files import FileSystemClient
from tickloom.sources.store import Store

# Steps within a stage are independent and run concurrently.
_STAGES = (("ingest",), ("trades", "quotes"), ("analytics", "publish"))
STEPS = tuple(step for stage in _STAGES for step in stage)

_log = logging.getLogger(__name__)


def run_day(
    store: Store,
    delivery_date: date | None,
    steps: Collection[str] = STEPS,
    run_id: str | None = None,
) -> None:
    """Run the pipeline for the files of ``delivery_date``, or backfill everything in the store if it is None.

    Late-arriving records for earlier days are also merged, and the affected analytics are rebuilt. The
    catalog tables receive the indicators for the delivery date or, in a backfill, the last day with trades.
    A scheduler can run ``steps`` as separate tasks. If it passes a ``run_id``, each completed step writes
    a marker file to the store, and a retry with the same ID runs only the remaining steps.
    """
    if not set(steps) <= set(STEPS):
        raise ValueError(f"steps must be among {STEPS}, not {steps}")
    batch = delivery_date.isoformat() if delivery_date else None
    tasks = {
        "ingest": lambda: ingest_deliveries(store, delivery_date),
        "trades": lambda: merge_records(
            store, store.read_accepted([TRADE], batch), [TRADE]
        ),
        "quotes": lambda: merge_records(
            store, store.read_accepted([QUOTE], batch), [QUOTE]
        ),
        "analytics": lambda: refresh_analytics(
            store, store.read_accepted(RECORD_TYPES, batch)
        ),
        "publish": lambda: publish_indicators(
            store, delivery_date or max(store.trades.days() - {None} | {date.min})
        ),
    }
    fs = FileSystemClient(store.spark)
    scope = batch or "all"

    def run_step(step: str) -> None:
        marker_path = (
            run_id and f"{store.root}/runs/{scope}/run={quote(run_id, safe='')}/{step}"
        )
        if marker_path and fs.exists(marker_path):
            _log.info("%s: %s was finished by an earlier attempt", scope, step)
            return
        tasks[step]()
        if marker_path:
            fs.touch(marker_path)
        _log.info("%s: %s finished", scope, step)

    for stage in _STAGES:
        run_concurrently(
            store.spark, run_step, [step for step in stage if step in steps]
        )


def control_totals(store: Store) -> DataFrame:
    """Return the totals per trade date used to reconcile the trade, quote and analytical tables."""
    aggs_by_table = {
        store.trades: [
            F.count("*").alias("trades"),
            F.sum("trade_size").alias("shares"),
        ],
        store.quotes: [F.count("*").alias("quotes")],
        store.analytical: [
            F.count("*").alias("analytical_rows"),
            F.count("last_trade_pr").alias("quotes_with_trade"),
        ],
    }
    counts = union_ticks(
        *(
            table.read().groupBy("trade_dt").agg(*aggs)
            for table, aggs in aggs_by_table.items()
        )
    )
    metric_names = (
        "trades",
        "quotes",
        "shares",
        "analytical_rows",
        "quotes_with_trade",
    )
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_names)
    return counts.filter(all_not_null("trade_dt")).groupBy("trade_dt").agg(*totals)
