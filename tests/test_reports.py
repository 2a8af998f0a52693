"""Tests for the market, trading and quality reports, using edge cases with hand-computed results."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.odd_snapshot import write_snapshot
from tests.ticks import DAY, make_timestamp, days_before, quote, make_trade, values
from tickloom.operators import correlation
from tickloom.operators.correlation import correlated_groups, correlated_pairs
from tickloom.operators.moments import Moments
from tickloom.operators.returns import half_hour_returns
from tickloom.queries.catalog import QUERIES
from tickloom.schema import ACTION_COLUMNS
from tickloom.sources.tick_data import SnapshotTickData

OPEN, CLOSE, MICROSECOND = -1800, 21_600, 0.000001


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on a snapshot built from the given ticks and extra tables."""

    def run_query(name, *ticks, **tables):
        trades, quotes = (
            [tick for tick in ticks if tick["rec_type"] == rec_type]
            for rec_type in "TQ"
        )
        return QUERIES[name](
            spark,
            write_snapshot(tmp_path, daily_trade=trades, daily_quote=quotes, **tables),
        )

    return run_query


def test_trade_side_uses_quote_rule_and_falls_back_to_tick_rule(report):
    ticks = (
        make_trade(0, 10.3),
        quote(0, 10.1, 10.2),
        make_trade(1, 10.15),
        make_trade(2, 10.15),
        make_trade(3, 10.1501),
        make_trade(4, 10.1),
    )
    assert values(
        report("trade_side", *ticks, quote(2.5, 12.0, 11.0), make_trade(5, 10.15)),
        "side",
        "basis",
    ) == [
        (None, None),
        ("sell", "tick"),
        ("sell", "tick"),
        ("buy", "quote"),
        ("sell", "quote"),
        ("buy", "tick"),
    ]


def test_execution_cost_is_size_weighted_with_exact_five_minute_horizon(report):
    quotes = (
        quote(0, 99.0, 101.0),
        quote(310, 100.0, 102.0),
        quote(310 + MICROSECOND, 1.0, 2.0),
    )
    costs = report(
        "execution_cost",
        *quotes,
        make_trade(0, 50.0),
        make_trade(5, 101.0, size=100),
        make_trade(10, 100.0, size=300),
    )
    assert values(costs, "trades", "effective_bps", "drift_bps", order=()) == [
        pytest.approx((2, 200 / 4, 100 * 3 / 4))
    ]


def test_spread_is_weighted_by_quote_duration_in_regular_hours(report):
    quotes = (
        quote(OPEN - 999, 10.0, 11.0),
        quote(OPEN + 100, 12.0, 11.0),
        quote(CLOSE - 300, 10.0, 15.0),
    )
    spreads = report("time_weighted_spread", *quotes, quote(CLOSE + 1, 1.0, 99.0))
    assert values(spreads, "quoted_us", "avg_spread", order=()) == [
        (400_000_000, (100 * 1 + 300 * 5) / 400)
    ]


def test_best_bid_offer_across_thirty_exchanges(report):
    initial_quotes = [
        quote(0, 10.0 + i, 50.0 + i, exchange=f"X{i:02}") for i in range(30)
    ]
    updates = quote(1, None, 50.0, exchange="X29"), quote(2, 38.0, 37.0, exchange="X27")
    best_quotes = report("best_bid_offer", *initial_quotes, *updates)
    assert values(
        best_quotes,
        "best_bid_pr",
        "bid_exchange",
        "best_ask_pr",
        "ask_exchange",
        "crossed",
    ) == [
        (39, "X29", 50, "X00", False),
        (38, "X28", 50, "X00", False),
        (38, "X27", 37, "X27", True),
    ]


def test_trade_through_requires_recent_prior_quote_from_another_exchange(report):
    quotes = quote(0, 10.0, 11.0, exchange="EASTX"), quote(0, 20.0, 21.0)
    trades = (
        make_trade(0, 9.0),
        make_trade(1, 10.0),
        make_trade(2, 11.0001),
        make_trade(60, 9.0),
        make_trade(60 + MICROSECOND, 8.0),
    )
    result = report("trade_throughs", *quotes, *trades)
    assert values(result, "event_tm", "away_bid_pr", "away_ask_pr") == [
        (make_timestamp(2), 10, 11),
        (make_timestamp(60), 10, 11),
    ]


def test_empty_bars_forward_fill_last_price_including_premarket(report):
    ticks = (
        make_trade(OPEN - 1, 5.0),
        make_trade(OPEN + 300, 8.0),
        make_trade(OPEN + 599, 6.0),
        make_trade(CLOSE, 9.0),
    )
    bars = report("gap_filled_bars", *ticks)
    prices = values(
        bars, "open_pr", "high_pr", "low_pr", "close_pr", "volume", order=["bar_start"]
    )
    assert prices == [(5, 5, 5, 5, 0), (8, 8, 6, 6, 200), *[(6, 6, 6, 6, 0)] * 76]


def test_top_movers_are_ranked_exactly_and_require_close_within_a_week(report):
    closes = {
        "A": (0.3, 0.33),
        "B": (1.0, 1.1),
        "C": (10.0, 12.0),
        "D": (7.0, 7.7),
        "E": (9.0, 9.9),
        "F": (5.0, 5.5),
    }
    closes |= {"FLAT": (4.0, 4.0), "DOWN": (4.0, 3.0)}
    days = days_before(7), DAY
    ticks = [
        make_trade(0, price, day=day, symbol=symbol)
        for symbol in closes
        for day, price in zip(days, closes[symbol])
    ]
    movers = report(
        "top_movers",
        *ticks,
        make_trade(0, 1.0, day=days_before(8)),
        make_trade(0, 99.0),
    )
    assert values(movers, "symbol", order=["direction", "place"]) == [
        "DOWN",
        "C",
        "A",
        "B",
        "D",
        "E",
    ]


def test_duplicate_deliveries_require_same_lines_with_same_counts(report):
    files = {"a": "xyy", "b": "yxy", "c": "xxy", "d": "xy"}
    make_path = f"input_data/csv/{DAY}/EASTX/{{}}.txt".format
    lines = [
        {"source_file": make_path(name), "value": line}
        for name in files
        for line in files[name]
    ]
    assert report("duplicate_deliveries", landing_csv=lines).collect() == [
        (make_path("b"), make_path("a"), 3)
    ]


def test_feed_silences_include_full_day_gaps_but_not_exact_five_minute_gaps(report):
    days = [days_before(2), days_before(1), DAY]
    offsets = range(OPEN, CLOSE + 1, 300)
    trades = [
        make_trade(offset, 1.0, day=day)
        for day in days
        for offset in offsets
        if (day, offset) != (DAY, 0)
    ]
    quotes = [
        quote(offset, day=day, exchange="EASTX")
        for day in days[::2]
        for offset in offsets
    ]
    gaps = report("feed_silences", *trades, *quotes)
    assert values(
        gaps, "exchange", "silent_from", "silent_to", "exchange_ticks", order=()
    ) == [
        (
            "EASTX",
            make_timestamp(OPEN, days[1]),
            make_timestamp(CLOSE, days[1]),
            2 * 79,
        ),
        ("NORTHX", make_timestamp(-300), make_timestamp(300), 3 * 79 - 1),
    ]


def test_symbol_absences_count_trading_days_not_calendar_days(report):
    days = [days_before(days_ago) for days_ago in (9, 8, 7, 3, 1, 0)]
    ticks = [make_trade(0, 1.0, day=day) for day in days] + [
        quote(0, day=days[i], symbol="RARE") for i in (1, 4)
    ]
    assert values(
        report("symbol_absences", *ticks),
        "kind",
        "first_dt",
        "last_dt",
        "days",
        order=["first_dt"],
    ) == [
        ("before_first_day", days[0], days[0], 1),
        ("interruption", days[2], days[3], 2),
        ("since_last_day", DAY, DAY, 1),
    ]


def test_misspellings_map_to_most_frequent_spelling(report):
    ticks = [
        make_trade(0, 1.0, symbol=symbol)
        for symbol in ("abc", "abc", "ABC", "ＡＢＣ ", "A BC", "ABD")
    ]
    result = report("symbol_misspellings", *ticks)
    assert values(result, "symbol", "usual_symbol", order=()) == [
        ("ABC", "abc"),
        ("ＡＢＣ ", "abc"),
    ]


def test_coverage_counts_missing_and_stale_indicators(report):
    ticks = (
        make_trade(0, 1.0, day=days_before(7)),
        make_trade(0, 1.0),
        make_trade(1000, None),
        quote(-1),
        quote(1800),
        quote(1801),
    )
    coverage = report("indicator_coverage", *ticks, quote(5, symbol="NEW"))
    assert coverage.collect() == [(DAY, "NORTHX", 4, 2, 1, 1)]


def test_close_is_adjusted_by_distinct_later_corporate_actions(report):
    action_rows = [
        (3, "split", 0.1),
        (2, "split", 0.5),
        (2, "split", 0.5),
        (0, "dividend", 0.9),
    ]
    action_rows += [(1, "split", 0.0), (-1, "split", 3.0)]
    actions = [
        dict(zip(ACTION_COLUMNS, ("AAA", days_before(days_ago), *fields)))
        for days_ago, *fields in action_rows
    ]
    ticks = (
        make_trade(0, 100.0, day=days_before(3)),
        quote(0, bid=46.0),
        quote(1, bid=46.0, symbol="NEW"),
    )
    movements = report("split_adjusted_movement", *ticks, corporate_actions=actions)
    assert values(movements, "adj_factor", "adj_close_pr", "bid_pr_mv") == [
        pytest.approx((0.45, 45, 1)),
        (1, 0, 46),
    ]


def test_market_breadth_includes_symbol_from_its_first_trade(report):
    closes = [
        make_trade(0, 10.0, day=days_before(1), symbol=symbol)
        for symbol in ("AAA", "BBB")
    ]
    ticks = (
        make_trade(OPEN + 300, 8.0),
        make_trade(OPEN + 301, 9.0),
        make_trade(OPEN + 900, 12.0, symbol="BBB"),
    )
    breadth = report(
        "market_breadth", *closes, *ticks, make_trade(OPEN, 1.0, symbol="NEW")
    ).filter(f"trade_dt = '{DAY}'")
    counts = values(
        breadth,
        "symbols",
        "advancing",
        "declining",
        "above_avg",
        "median_ratio",
        order=["mark_tm"],
    )
    assert counts == [(1, 0, 1, 0, 0.8), (1, 0, 1, 1, 0.9), *[(2, 1, 1, 1, 1.05)] * 76]


def test_backtest_fills_at_next_quote_and_ends_with_no_open_position(report):
    trades = (
        make_trade(0, 10.0),
        make_trade(10, 12.0),
        make_trade(20, 8.0),
        make_trade(30, 14.0),
    )
    quotes = (
        quote(10, 1.0, 2.0),
        quote(11, 11.0, 12.0),
        quote(12),
        quote(21, 9.0, 9.5),
        quote(31, 13.0, 14.0),
    )
    late_signal_ticks = [{**tick, "symbol": "BBB"} for tick in (*trades[:2], quotes[1])]
    round_trips = report(
        "trend_backtest", *trades, *quotes, quote(40, 20.0, 21.0), *late_signal_ticks
    )
    assert values(
        round_trips, "trip_nb", "buy_pr", "sell_pr", "total_profit", order=()
    ) == [(1, 12, 9, -3), (2, 14, 20, 3)]


def test_rule_changes_are_counted_per_legacy_row(report):
    tied_closes = make_trade(0, 5.0, day=days_before(1)), make_trade(
        0, 6.0, day=days_before(1), seq=2
    )
    impact = report(
        "legacy_rule_impact",
        *tied_closes,
        make_trade(0, 10.0),
        quote(0),
        quote(5),
        make_trade(10, 20.0),
    )
    assert impact.collect() == [("NORTHX", 2, 4, 2, 2, 2, 3)]


@pytest.mark.parametrize("operator", [correlated_pairs, correlated_groups])
def test_correlations_are_independent_of_block_and_chunk_size(
    spark, small_dir, monkeypatch, operator
):
    returns = half_hour_returns(SnapshotTickData(spark, small_dir).quotes())
    monkeypatch.setattr(correlation, "_DAYS_PER_CHUNK", 10**6)
    expected = operator(returns, threshold=0.4).toArrow()
    monkeypatch.setattr(correlation, "_DAYS_PER_CHUNK", 1)
    assert len(expected) > 10
    assert_same_rows(operator(returns, threshold=0.4, block_size=7).toArrow(), expected)


def test_merged_moments_are_exact_for_constant_and_nearly_constant_series():
    samples = np.array([1, 5, np.nan, 2, 8, 3, 9, 4])
    series = np.stack([samples, 0.1 + 1e-9 * samples, np.full(8, 0.1)])
    corr_matrix = (
        Moments.of(series[:, :4], series[:, :4])
        .merge(Moments.of(series[:, 4:], series[:, 4:]))
        .correlation()
    )
    assert corr_matrix[0, 1] == pytest.approx(1) and np.isnan(corr_matrix[2]).all()
