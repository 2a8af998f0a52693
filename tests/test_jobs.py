"""Test batch jobs against a store: partition pruning, selective overwrites and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.deliveries import write_landing_file, list_partition_files
from tests.sessions import get_query_plan, create_test_session
from tests.ticks import (
    DAY,
    days_before,
    quote,
    quotes,
    records,
    make_trade,
    trades,
    values,
)
from tickloom.operators.audits import quote_control_totals
from tickloom.plans import daily, eod, ingest
from tickloom.plans.analytical import (
    MOVING_AVERAGE_TABLE,
    PRIOR_CLOSE_TABLE,
    load_analytical_day,
)
from tickloom.plans.daily import control_totals, run_day
from tickloom.plans.eod import (
    TotalsMismatch,
    append_records,
    compact_tables,
    import_ticks,
    load_records,
    merge_records,
    migrate_quotes,
)
from tickloom.plans.ingest import (
    ingest_deliveries,
    ingest_pending_files,
    ingested_files,
)
from tickloom.queries.landing import ingest_csv, ingest_new_files, landing_scan
from tickloom.queries.loading_sql import LATEST_RECORDS
from tickloom.settings import HEAVY_KEY_ROWS, MAX_BROADCAST_BYTES
from tickloom.sources.landing import (
    UnreadableFileNameError,
    read_landing,
    stored_name,
    stream_landing,
    write_landing,
)
from tickloom.sources.store import Store
from tickloom.sources.tables import DatePartitionedTable, repartition_for_write
from tickloom.sources.tick_data import SnapshotTickData


class SimulatedOutageError(Exception):
    pass


def fail(*args, **kwargs):
    raise SimulatedOutageError


def test_landing_scan_reads_only_selected_directories(spark, store):
    selected_file = write_landing_file(store, DAY, "one", "", "two\r")
    write_landing_file(store, DAY, "other exchange", exchange="EASTX")
    write_landing_file(store, days_before(1), "other day")
    lines = read_landing(
        spark, store.root, "csv", [DAY, days_before(5)], ["NORTHX", "WESTX"]
    )
    assert sorted(lines.collect()) == [
        (selected_file, ""),
        (selected_file, "one"),
        (selected_file, "two"),
    ]
    assert len(lines.inputFiles()) == 1
    assert read_landing(spark, store.root, "json").isEmpty()


@pytest.mark.parametrize(
    "files, parts", [(1, 4), (70, 70)], ids=["one large file", "many scattered files"]
)
def test_write_landing_round_trips_with_few_part_files(spark, store, files, parts):
    source_file_expr = (
        f"concat('input_data/csv/{DAY}/NORTHX/', id % {files}, '.txt') AS source_file"
    )
    lines = spark.range(0, 4000, numPartitions=4).selectExpr(
        source_file_expr, "string(id) AS value"
    )
    write_landing(lines, store.root)
    reloaded_df = read_landing(spark, store.root, "csv")
    assert len(reloaded_df.inputFiles()) == parts
    assert sorted(reloaded_df.collect()) == sorted(lines.collect())


def test_reingest_overwrites_only_requested_date(store):
    write_landing_file(
        store, days_before(1), make_trade(0, 1, day=days_before(1)), fmt="json"
    )
    write_landing_file(store, DAY, make_trade(0, 2), "made-up junk")
    ingest_deliveries(store)
    assert values(store.read_accepted(["B"]), "raw", "reject_reason") == [
        ("made-up junk", "bad_arity")
    ]
    write_landing_file(store, DAY, make_trade(0, 3))
    ingest_deliveries(store, DAY)
    assert values(store.read_accepted(), "format", "partition", "trade_pr") == [
        ("json", "T", 1),
        ("csv", "T", 3),
    ]


def test_incremental_ingest_is_exactly_once_after_failure(store, monkeypatch):
    first_file = write_landing_file(store, DAY, make_trade(0, 1), quote(1))
    assert ingest_pending_files(store) == "run-000001"
    second_file = write_landing_file(store, DAY, make_trade(2, 2), name="b.txt")
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(ingest, "file_contents", fail)
        ingest_pending_files(store)
    third_file = write_landing_file(store, DAY, make_trade(3, 3), "", fmt="json")
    assert ingest_pending_files(store) == "run-000002"
    assert ingest_pending_files(store) is None
    assert values(store.read_accepted(["T"]), "trade_pr") == [1, 2, 3]
    ingest_log = values(
        ingested_files(store), "source_file", "run_nb", "lines", "rejected", order=()
    )
    assert ingest_log == [
        (first_file, 1, 2, 0),
        (second_file, 2, 1, 0),
        (third_file, 2, 2, 1),
    ]


def test_load_overwrites_only_affected_partitions(spark, store):
    load_records(
        store,
        records(
            spark,
            make_trade(0, 1, day=days_before(1)),
            make_trade(0, 2),
            make_trade(0, 3, trade_dt=None),
        ),
    )
    files_before = list_partition_files(store.trades, days_before(1))
    load_records(store, records(spark, make_trade(5, 4)))
    assert values(store.trades.read(), "trade_pr") == [3, 1, 4]
    assert list_partition_files(store.trades, days_before(1)) == files_before
    pruned_df = store.trades.read([DAY, None, days_before(9)])
    assert values(pruned_df, "trade_pr") == [3, 4]
    assert len(pruned_df.inputFiles()) == 2


@pytest.mark.parametrize(
    "limit, copies_rest",
    [(1000, True), (0, False)],
    ids=["few late keys", "too many late keys"],
)
def test_merge_keeps_latest_version_and_is_idempotent(
    spark, tmp_path, monkeypatch, limit, copies_rest
):
    session = create_test_session(spark, {MAX_BROADCAST_BYTES: limit})
    store = Store(session, str(tmp_path))
    plans = []
    original_replace = DatePartitionedTable.replace_days
    load_records(
        store,
        records(
            session,
            make_trade(0, 7, day=days_before(1)),
            *(make_trade(i, 1) for i in range(4)),
        ),
    )
    files_before = list_partition_files(store.trades, days_before(1))
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace_days",
        lambda table, df: plans.append(get_query_plan(df))
        or original_replace(table, df),
    )
    late_trades = (
        make_trade(0, 2, delay=9),
        make_trade(1, 3, delay=0),
        make_trade(2, 1),
        make_trade(9, 4, seq=None),
    )
    incoming = records(session, *late_trades, make_trade(0, 5, day=days_before(-1)))
    for _ in range(2):
        merge_records(store, incoming, track_actions=True)
        merged = values(store.read_ticks("action"), "trade_pr", "action")
        assert merged == [
            (7, None),
            (2, "updated"),
            *[(1, None)] * 3,
            (4, "inserted"),
            (5, "inserted"),
        ]
    assert ["SortMergeJoin" not in plan for plan in plans] == [copies_rest] * 2
    assert list_partition_files(store.trades, days_before(1)) == files_before


def test_multi_day_write_produces_one_file_per_partition(spark, store):
    days = [days_before(age) for age in range(30)]
    ticks = trades(
        spark, *(make_trade(i, 1, day=day) for day in days for i in range(16))
    ).repartition(16)
    store.trades.replace_days(repartition_for_write(ticks, days))
    assert len(store.trades.read().inputFiles()) == 30


@pytest.mark.parametrize(
    "write", [migrate_quotes, lambda store, df: import_ticks(store, {"Q": df})]
)
def test_duplicates_from_one_input_split_are_written_by_multiple_tasks(
    spark, tmp_path, write
):
    session = create_test_session(
        spark,
        {HEAVY_KEY_ROWS: 100, "spark.sql.adaptive.coalescePartitions.enabled": False},
    )
    write(Store(session, str(tmp_path)), quotes(session, *[quote(0)] * 800).coalesce(1))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 800
    assert max(rows_per_file) < 400


def test_migrated_files_are_ordered_by_symbol_and_time(spark, store, odd_dir):
    migrate_quotes(store, SnapshotTickData(spark, odd_dir).quotes())
    for path in Path(store.quotes.path).rglob("*.parquet"):
        rows = pq.ParquetFile(path).read(["symbol", "event_tm"]).to_pylist()
        assert rows == sorted(
            rows, key=lambda row: [(value is not None, value) for value in row.values()]
        )


def test_migration_control_totals_detect_altered_price(spark, store, monkeypatch):
    monkeypatch.setattr(eod, "cluster_for_lookups", lambda df: df.replace(10.0, 10.01))
    source_df = quotes(spark, quote(0, bid=10.0))
    with pytest.raises(TotalsMismatch, match=str(DAY)):
        migrate_quotes(store, source_df)
    assert (
        quote_control_totals(store.quotes.read()).first()[:-1]
        == quote_control_totals(source_df).first()[:-1]
    )


def test_analytical_load_overwrites_date_partition_and_catalog_tables(spark, tmp_path):
    session = create_test_session(spark, {})
    yesterday = days_before(1)
    store = Store(session, str(tmp_path))
    load_records(
        store,
        records(
            session,
            make_trade(0, 30, day=yesterday),
            quote(1, day=yesterday),
            make_trade(0, 31),
            quote(1),
        ),
    )
    for day in (yesterday, DAY, DAY):
        load_analytical_day(store, day)
    assert values(store.analytical.read(), "close_pr", "last_trade_pr") == [
        (0, 30),
        (30, 31),
    ]
    assert values(session.table(MOVING_AVERAGE_TABLE), "trade_dt", "mov_avg_pr") == [
        (DAY, 31)
    ]
    assert values(
        session.table(PRIOR_CLOSE_TABLE), "close_dt", "close_pr", order=()
    ) == [(yesterday, 30)]


def test_late_trade_rebuilds_its_day_and_next_trading_day(store):
    days = [days_before(age) for age in (6, 5, 2, 1)]
    write_landing_file(
        store,
        days[-1],
        *(
            tick
            for day in days
            for tick in (make_trade(0, 10, day=day), quote(1, day=day))
        ),
    )
    run_day(store, days[-1])
    files_before = [list_partition_files(store.analytical, day) for day in days]
    write_landing_file(
        store, DAY, make_trade(0, 12, day=days[1], delay=999_999), fmt="json"
    )
    for _ in range(2):
        run_day(store, DAY)
        assert values(store.analytical.read(), "close_pr", "last_trade_pr") == [
            (0, 10),
            (10, 12),
            (12, 10),
            (10, 10),
        ]
    assert [
        list_partition_files(store.analytical, day) == files
        for day, files in zip(days, files_before)
    ] == [True, False, False, True]


@pytest.mark.parametrize("run_id", [None, "scheduled 2020-08-06T17:00"])
def test_retry_recovers_from_failure_between_trade_and_quote_merges(
    store, monkeypatch, run_id
):
    def merge_trades_only(store, incoming, rec_types):
        return (
            merge_records(store, incoming, rec_types) if rec_types == ["T"] else fail()
        )

    write_landing_file(
        store,
        DAY,
        quote(0),
        make_trade(1, 10),
        make_trade(1, 11, size=70, delay=5),
        quote(2),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutageError):
        patch.setattr(daily, "merge_records", merge_trades_only)
        run_day(store, DAY, run_id=run_id)
    files_before = list_partition_files(store.trades, DAY)
    assert not store.quotes.days()
    run_day(store, DAY, run_id=run_id)
    assert control_totals(store).collect() == [(DAY, 1, 2, 70, 2, 1)]
    assert (list_partition_files(store.trades, DAY) == files_before) == (
        run_id is not None
    )


@pytest.mark.parametrize("upsert", [merge_records, append_records])
def test_upsert_preserves_tied_versions_of_other_keys(either_plan, tmp_path, upsert):
    store = Store(either_plan, str(tmp_path))
    load_records(
        store,
        records(
            either_plan,
            make_trade(0, 1),
            make_trade(0, 2),
            make_trade(1, 3),
            make_trade(1, 4),
        ),
        ties="keep",
    )
    upsert(store, records(either_plan, make_trade(1, 5, delay=9), make_trade(2, 6)))
    compact_tables(store)
    assert values(store.read_ticks("tied_rows"), "trade_pr", "tied_rows") == [
        (1, 2),
        (2, 2),
        (5, None),
        (6, None),
    ]


def test_append_does_not_rewrite_partition_until_compaction(spark, store):
    load_records(store, records(spark, make_trade(0, 1), make_trade(1, 2)))
    files_before = list_partition_files(store.trades, DAY)
    append_records(store, records(spark, make_trade(1, 7, delay=9)), compact_after=2)
    assert list_partition_files(store.trades, DAY) == files_before
    assert values(store.trades.read([DAY]), "trade_pr") == [1, 7]
    append_records(store, records(spark, make_trade(0, 0, delay=0)), compact_after=2)
    assert values(spark.read.parquet(store.trades.path), "trade_pr") == [1, 7]


def test_replayed_deltas_match_full_load_before_and_after_compaction(
    spark, store, odd_dir
):
    versions = SnapshotTickData(spark, odd_dir).accepted_records()
    expected = run_sql(LATEST_RECORDS, odd_dir)
    for fmt in ("json", "csv", "json"):
        append_records(store, versions.filter(versions["format"] == fmt))
    assert_same_rows(store.read_ticks("date").toArrow(), expected)
    compact_tables(store)
    assert_same_rows(store.read_ticks("date").toArrow(), expected)
    assert "Join" not in get_query_plan(store.read_ticks())


@pytest.mark.parametrize("name", ["_resend.txt", ".b.txt", "feed-10:30.txt"])
@pytest.mark.parametrize("read", [read_landing, stream_landing])
def test_unreadable_file_name_is_reported_in_error(spark, store, name, read):
    write_landing_file(store, DAY, "line", name=name)
    with pytest.raises(UnreadableFileNameError, match=name):
        read(spark, store.root, "csv")


def test_escaped_file_is_read_under_original_name(spark, store):
    write_landing_file(
        store, DAY, "line", name=stored_name("_resend.txt"), exchange="_X"
    )
    write_landing_file(store, DAY, "upload in progress", name=".a.txt.partial")
    assert read_landing(spark, store.root, "csv").collect() == [
        (f"input_data/csv/{DAY}/_X/_resend.txt", "line")
    ]


def test_queries_read_live_store_files_in_place(spark, store):
    selected_file = write_landing_file(store, DAY, make_trade(0, 1), exchange="EASTX")
    write_landing_file(store, days_before(1), make_trade(0, 2), exchange="EASTX")
    assert values(ingest_csv(spark, store.root), "trade_pr") == [1, 2]
    assert values(
        ingest_new_files(spark, store.root), "run_nb", order=["source_file"]
    ) == [1, 2]
    for day, exchange in ((DAY, "WESTX"), (days_before(1), "EASTX")):
        # These files are not valid gzip, so the job fails if the scan opens one.
        write_landing_file(
            store, day, "made-up junk", exchange=exchange, name="broken.txt.gz"
        )
    scanned_df = landing_scan(spark, store.root, DAY, DAY)
    assert values(scanned_df, "source_file", order=()) == [selected_file]
    assert [
        path.endswith(f"{store.root}/{selected_file}")
        for path in scanned_df.inputFiles()
    ] == [True]


def test_run_publishes_its_date_to_new_sessions_even_when_rebuilding_earlier_dates(
    spark, tmp_path
):
    store = Store(create_test_session(spark, {}), str(tmp_path))
    yesterday = days_before(1)
    write_landing_file(
        store, yesterday, make_trade(0, 30, day=yesterday), quote(1, day=yesterday)
    )
    write_landing_file(
        store, DAY, make_trade(0, 31), make_trade(0, 29, day=yesterday, delay=90_000)
    )
    run_day(store, yesterday)
    run_day(Store(create_test_session(spark, {}), store.root), DAY)
    new_session = create_test_session(spark, {})
    assert Store(new_session, store.root).attach_catalog() == [
        PRIOR_CLOSE_TABLE,
        MOVING_AVERAGE_TABLE,
    ]
    assert values(
        new_session.table(MOVING_AVERAGE_TABLE), "trade_dt", "mov_avg_pr"
    ) == [(DAY, 31)]
    assert values(
        new_session.table(PRIOR_CLOSE_TABLE), "close_dt", "close_pr", order=()
    ) == [(yesterday, 29)]
