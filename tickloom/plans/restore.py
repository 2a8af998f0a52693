"""Restore a working store from a snapshot."""

from functools import partial

from tickloom.plans.eod import load_records
from tickloom.schema import FORMATS
from tickloom.session import run_concurrently
from tickloom.sources.landing import write_landing
from tickloom.sources.store import Store
from tickloom.sources.tick_data import TickData


def restore_store(store: Store, data: TickData) -> None:
    """Populate an empty ``store`` with the files and tables in ``data``, keeping each loaded record's latest version."""
    if store.exists():
        raise FileExistsError(f"{store.root} already holds a store")
    accepted = data.accepted()
    by_format = {
        fmt: accepted.filter(accepted["format"] == fmt).drop("format")
        for fmt in FORMATS
    }
    writes = [
        partial(write_landing, data.landed_lines(*FORMATS), store.landing_root),
        partial(data.corporate_actions().write.parquet, store.actions_path),
        partial(load_records, store, data.ticks()),
        *(
            partial(store.write_accepted, df, fmt, "restored")
            for fmt, df in by_format.items()
        ),
    ]
    run_concurrently(store.spark, lambda write: write(), writes)
