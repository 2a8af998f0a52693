"""Test moving averages, as-of joins, prior closes and corrections on handcrafted ticks."""

import pytest
from pyspark.sql import functions as F

from tests.sessions import create_test_session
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
from tickloom.operators.asof import asof_fill
from tickloom.operators.closes import prior_closes
from tickloom.operators.corrections import latest_per_key
from tickloom.operators.enrichment import legacy_quote_analytics, quote_analytics
from tickloom.operators.moving import moving_average, find_price_spikes
from tickloom.operators.smoothing import exponential_moving_average
from tickloom.operators.tape import find_sequence_gaps
from tickloom.settings import HEAVY_KEY_ROWS


def test_moving_average_window_bounds_are_inclusive(either_plan):
    ticks = trades(
        either_plan, make_trade(0, 1), make_trade(1800, 2), make_trade(1801, 3)
    )
    assert values(moving_average(ticks), "mov_avg_pr") == [1, 1.5, 2.5]


def test_moving_average_at_second_resolution_includes_later_trades_in_same_second(
    spark,
):
    ticks = trades(spark, make_trade(0.1, 1), make_trade(0.9, 3))
    assert values(moving_average(ticks), "mov_avg_pr") == [1, 2]
    assert values(moving_average(ticks, resolution="seconds"), "mov_avg_pr") == [2, 2]


def test_moving_average_keeps_precision_after_large_price_leaves_window(spark):
    ticks = trades(
        spark,
        make_trade(0, 999_999_999.9999),
        make_trade(1, 0.0001),
        make_trade(1801, 0.0003),
        make_trade(9000, None),
    )
    assert values(moving_average(ticks), "mov_avg_pr")[2:] == [0.0002, None]


def test_moving_average_is_exact_when_price_sum_exceeds_bigint(spark):
    session = create_test_session(spark, {HEAVY_KEY_ROWS: 10**9})
    high_price_df = trades(
        session, *[make_trade(0, 999_999_999.9999), make_trade(0, 999_999_999.9997)] * 4
    )
    replicated_df = high_price_df.select(
        "*", F.explode(F.sequence(F.lit(1), 1250 * F.col("trade_size")))
    )
    assert moving_average(replicated_df).select("mov_avg_pr").distinct().collect() == [
        (999_999_999.9998,)
    ]


def test_exactly_five_percent_is_not_a_spike(spark):
    pairs = [
        make_trade(0, 20.2),
        make_trade(1, 21.21),
        make_trade(0, 20.2, symbol="BBB"),
        make_trade(1, 21.2101, symbol="BBB"),
    ]
    assert values(find_price_spikes(trades(spark, *pairs)), "symbol") == ["BBB"]


@pytest.mark.parametrize(
    "matching, expected",
    [
        ({}, [None, 2, 2, 3, 3]),
        ({"allow_exact": False}, [None, None, 2, 2, 3]),
        ({"direction": "forward"}, [1, 1, 3, 3, None]),
        ({"direction": "forward", "allow_exact": False}, [1, 3, 3, None, None]),
    ],
)
def test_asof_directions_and_ties(either_plan, matching, expected):
    trades_df = trades(
        either_plan,
        make_trade(10, 2, seq=2),
        make_trade(10, 1, seq=1),
        make_trade(15, None),
        make_trade(30, 3),
    )
    quotes_df = quotes(either_plan, *map(quote, (5, 10, 20, 30, 40)))
    assert (
        values(
            asof_fill(quotes_df, trades_df, {"price": F.col("trade_pr")}, **matching),
            "price",
        )
        == expected
    )


def test_asof_keeps_null_key_rows_unmatched(spark):
    trades_df = trades(
        spark,
        make_trade(0, 1),
        make_trade(0, 2, symbol=None),
        make_trade(0, 3, event_tm=None),
    )
    quotes_df = quotes(
        spark,
        quote(5, symbol=None),
        quote(5, event_tm=None),
        quote(5, exchange="northx"),
    )
    for direction in ("backward", "forward"):
        filled_df = asof_fill(
            quotes_df, trades_df, {"price": F.col("trade_pr")}, direction=direction
        )
        assert values(filled_df, "price") == [None] * 3


def test_prior_close_lookback_defaults_to_seven_days(spark):
    ticks = trades(
        spark,
        *(
            make_trade(0, age, day=days_before(age), symbol=f"S{age}")
            for age in (0, 1, 3, 7, 8)
        ),
    )
    is_today = F.col("trade_dt") == DAY
    assert values(prior_closes(ticks).filter(is_today), "close_pr", order=()) == [
        1,
        3,
        7,
    ]
    assert values(
        prior_closes(ticks, lookback_days=1).filter(is_today), "close_pr", order=()
    ) == [1]


def test_quote_analytics_computes_indicators(either_plan):
    yesterday = [
        make_trade(0, 29, day=days_before(1), seq=1),
        make_trade(0, 30, day=days_before(1), seq=2),
    ]
    today = [
        make_trade(0, 31),
        make_trade(60, 33),
        make_trade(1830, None),
        make_trade(9000, 99),
    ]
    result_df = quote_analytics(
        quotes(either_plan, quote(7200, 30.45, 31)),
        trades(either_plan, *yesterday, *today),
    )
    indicators = values(
        result_df,
        "close_pr",
        "last_trade_pr",
        "last_mov_avg_pr",
        "bid_pr_mv",
        "ask_pr_mv",
    )
    assert indicators == [pytest.approx((30, 33, 33, 0.45, 1))]


@pytest.mark.parametrize(
    "missing_close, expected", [(0.0, (0.0, 30.45)), (None, (None, None))]
)
def test_price_movement_without_prior_close(spark, missing_close, expected):
    result_df = quote_analytics(
        quotes(spark, quote(5, 30.45)),
        trades(spark, make_trade(0, 30)),
        missing_close=missing_close,
    )
    assert values(result_df, "close_pr", "bid_pr_mv") == [expected]


def test_legacy_analytics_uses_next_trade_and_duplicates_quotes_for_tied_closes(spark):
    tied_closes = [
        make_trade(0, 29, day=days_before(1)),
        make_trade(0, 30, day=days_before(1)),
    ]
    ticks = trades(spark, *tied_closes, make_trade(0, 1), make_trade(7200, 3))
    result_df = legacy_quote_analytics(quotes(spark, quote(60)), ticks, DAY)
    assert values(result_df, "close_pr", "last_trade_pr", "last_mov_avg_pr") == [
        (29, 3, 2),
        (30, 3, 2),
    ]


def test_correction_replaces_only_record_with_same_key(spark):
    versions = records(
        spark,
        make_trade(0, 9),
        make_trade(0, None, delay=60),
        make_trade(0, 5, exchange="EASTX"),
        quote(0),
    )
    latest = values(latest_per_key(versions), "rec_type", "exchange", "trade_pr")
    assert latest == [("Q", "NORTHX", None), ("T", "EASTX", 5), ("T", "NORTHX", None)]
    key_without_exchange = (
        "trade_dt",
        "rec_type",
        "symbol",
        "event_tm",
        "event_seq_nb",
    )
    assert values(latest_per_key(versions, key_without_exchange), "exchange") == [
        "NORTHX",
        "NORTHX",
    ]


def test_latest_per_key_handles_arrival_time_ties(either_plan):
    versions = records(
        either_plan,
        make_trade(0, 9, delay=0),
        make_trade(0, 1),
        make_trade(0, 2),
        make_trade(0, 2),
    )
    assert values(latest_per_key(versions), "trade_pr") == [2]
    assert values(latest_per_key(versions, ties="keep"), "trade_pr", "tied_rows") == [
        (1, 3),
        (2, 3),
        (2, 3),
    ]


@pytest.mark.parametrize(
    "weight, block_trades", [(0.1, 4096), (0.00001, 100), (0.999, 4096)]
)
def test_ema_matches_recurrence_over_long_trading_session(spark, weight, block_trades):
    prices = [1e9 if i == 2700 else 10 + i % 17 / 100 for i in range(7000)]
    expected = [prices[0]]
    for price in prices[1:]:
        expected.append((1 - weight) * expected[-1] + weight * price)
    ticks = trades(spark, *(make_trade(i, price) for i, price in enumerate(prices)))
    assert values(
        exponential_moving_average(ticks, weight, block_trades), "ema_pr"
    ) == pytest.approx(expected, rel=1e-11)


def test_finds_sequence_gaps_across_bigint_range(spark):
    seq_numbers = sorted(
        {-(2**62), *range(-130, 200), 2**63 - 1} - {-65, -64, -1, 5, 7, 63, 128}
    )
    expected = [
        (low + 1, high - 1)
        for low, high in zip(seq_numbers, seq_numbers[1:])
        if high > low + 1
    ]
    gaps = find_sequence_gaps(
        trades(spark, *(make_trade(0, 1, seq=seq) for seq in seq_numbers * 2))
    )
    assert values(gaps, "gap_start", "gap_end", order=()) == expected


@pytest.mark.parametrize(
    "misuse",
    [
        lambda ticks: moving_average(ticks, resolution="minutes"),
        lambda ticks: latest_per_key(ticks, ties="all"),
        lambda ticks: asof_fill(
            ticks, ticks, {"price": F.col("trade_pr")}, direction="nearest"
        ),
        lambda ticks: exponential_moving_average(ticks, weight=1),
    ],
)
def test_invalid_options_raise_value_error(spark, misuse):
    with pytest.raises(ValueError):
        misuse(trades(spark, make_trade(0, 1)))
