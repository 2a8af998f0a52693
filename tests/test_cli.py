"""Tests for the CLI commands run by schedulers and operators."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.deliveries import write_landing_file
from tests.ticks import DAY, days_before, quote, make_trade, values
from tickloom.cli import main
from tickloom.plans.eod import append_records
from tickloom.queries.catalog import QUERIES
from tickloom.queries.landing_sql import REJECTS_BY_DELIVERY
from tickloom.queries.quality_sql import ACCEPTED_SUMMARY
from tickloom.streaming import loading

LOAD_SCENARIOS = {
    "one run per date": [
        f"run --date {days_before(1)}",
        f"run --date {DAY} --run-id 7",
    ],
    "stage by stage": [
        "ingest",
        "eod-load",
        f"reload --day {DAY}",
        f"analytical-load --day {DAY}",
    ],
    "progressively": ["ingest-new", "eod-load --batch run-000001 --refresh-analytics"],
    "day by day": [
        "ingest",
        f"reload --day {days_before(1)}",
        f"reload --day {DAY} --refresh-analytics",
    ],
    "as streams": ["follow", "compact", f"backfill --first {DAY}"],
    "as streams throughout": ["follow --refresh-analytics"],
}


@pytest.mark.parametrize("way", LOAD_SCENARIOS)
def test_all_load_scenarios_produce_same_analytics(spark, store, way, capsys):
    write_landing_file(store, days_before(1), make_trade(0, 30, day=days_before(1)))
    write_landing_file(
        store, DAY, make_trade(0, 99), "made-up junk", quote(5, bid=30.5)
    )
    write_landing_file(store, DAY, make_trade(0, 31, delay=60), fmt="json")
    for command in [*LOAD_SCENARIOS[way], "totals"]:
        subcommand, *options = command.split()
        main([subcommand, store.root, *options], spark)
    assert values(
        store.analytical.read([DAY]), "close_pr", "last_trade_pr", "bid_pr_mv"
    ) == [(30, 31, 0.5)]
    assert f"|{DAY}|1|1|100|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_follow_with_interval_loads_files_and_stops_on_first_failure(
    spark, store, monkeypatch
):
    def append_and_fail(*args):
        append_records(*args)
        raise OSError("outage made up for the test")

    monkeypatch.setattr(loading, "append_records", append_and_fail)
    write_landing_file(store, DAY, make_trade(0, 30))
    with pytest.raises(StreamingQueryException, match="outage"):
        main(["follow", store.root, "--interval", "1 second"], spark)
    assert values(store.trades.read(), "trade_pr") == [30]
    assert not spark.streams.active


def test_query_results_on_restored_store_match_snapshot(
    spark, store, odd_dir, tmp_path
):
    main(["restore", store.root, "--snapshot", odd_dir], spark)
    for name, sql in (
        ("reject_report", REJECTS_BY_DELIVERY),
        ("accepted_counts", ACCEPTED_SUMMARY),
    ):
        main(["query", name, store.root, "--output", str(tmp_path / name)], spark)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).toArrow(), run_sql(sql, odd_dir)
        )
    with pytest.raises(FileExistsError):
        main(["restore", store.root, "--snapshot", odd_dir], spark)


def test_query_command_accepts_options(spark, small_dir, capsys):
    main(["query", "day_preview", small_dir, "day=2020-08-04", "--rows", "3"], spark)
    assert capsys.readouterr().out.count("|2020-08-04|") == 3


def test_queries_command_lists_every_query(capsys):
    main(["queries"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(QUERIES)


@pytest.mark.parametrize(
    "command",
    ["run {}", "query day_preview {} days=3", "query day_preview {} day=soon"],
)
def test_invalid_arguments_exit_with_error_status(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.format(tmp_path).split(), spark)
