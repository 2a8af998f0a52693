"""Tests that compare sketches with exact results and evaluate trained models on held-out days."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.ticks import (
    DAY,
    make_timestamp,
    days_before,
    quote,
    quotes,
    records,
    make_trade,
    trades,
    values,
)
from tickloom.models.activity_forecast import forecast_trade_counts
from tickloom.models.correction_risk import predict_corrections
from tickloom.models.liquidity import assign_liquidity_tiers
from tickloom.models.quote_anomalies import score_quotes
from tickloom.models.trade_direction import predict_direction
from tickloom.operators.sketches import sample_per_symbol
from tickloom.queries import estimates, estimates_sql
from tickloom.sources.tick_data import SnapshotTickData


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(table, label_col, score_col) -> float:
    labels = table[label_col].to_numpy()
    ranks = table[score_col].to_pandas().rank().to_numpy()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def run_and_verify_query(query, sql, spark, data_dir):
    """Run the query, verify the columns that ``sql`` computes exactly, and return the full result."""
    result = query(spark, data_dir).toArrow()
    expected = run_sql(sql, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    return result


def index_by_exchange_and_date(table) -> dict:
    return {(row["exchange"], row["trade_dt"]): row for row in table.to_pylist()}


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimated = index_by_exchange_and_date(
        estimates.approx_spread_quantiles(spark, data_dir).toArrow()
    )
    exact = index_by_exchange_and_date(run_sql(estimates_sql.SORTED_SPREADS, data_dir))
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        spreads = exact[group]["spreads"]
        count = row["quotes"]
        assert count == len(spreads)
        for percentile in (50, 90, 99):
            min_rank = (2 * percentile - 1) * count // 200
            max_rank = -(-(2 * percentile + 1) * count // 200)
            assert (
                spreads[max(min_rank, 1) - 1] - 1e-6
                <= row[f"p{percentile}_bps"]
                <= spreads[max_rank - 1] + 1e-6
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimated = index_by_exchange_and_date(
        estimates.approx_distinct_records(spark, data_dir).toArrow()
    )
    exact = index_by_exchange_and_date(run_sql(estimates_sql.DISTINCT_COUNTS, data_dir))
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        assert row["received"] == exact[group]["received"]
        for name in ("records", "symbols"):
            assert row[name] == pytest.approx(exact[group][name], rel=0.05, abs=2)


def test_sample_has_up_to_twenty_distinct_quotes_per_day_and_symbol(spark, data_dir):
    sample = [
        tuple(row.values())
        for row in estimates.quote_sample(spark, data_dir).toArrow().to_pylist()
    ]
    population = {
        tuple(row.values())
        for row in run_sql(estimates_sql.QUOTE_POPULATION, data_dir).to_pylist()
    }
    assert len(set(sample)) == len(sample) and set(sample) <= population
    assert Counter(row[:2] for row in sample) == {
        row[:2]: min(row[-1], 20) for row in population
    }


def test_sample_is_uniform_over_time_and_independent_of_row_order(spark):
    rows = [
        quote(i, seq=i, symbol=f"S{symbol}")
        for symbol in range(100)
        for i in range(100)
    ]
    sample, reversed_input_sample = (
        values(sample_per_symbol(quotes(spark, *input_rows)), "event_seq_nb")
        for input_rows in (rows, rows[::-1])
    )
    assert sample == reversed_input_sample
    assert np.bincount(np.array(sample) // 25).tolist() == pytest.approx(
        [500] * 4, abs=70
    )


def test_predicts_trade_direction_on_held_out_days(spark, data_dir, large_dir):
    scored = run_and_verify_query(
        estimates.next_trade_direction, estimates_sql.LATER_DIRECTIONS, spark, data_dir
    )
    assert all(0 <= probability <= 1 for probability in scored["p_up"].to_pylist())
    if data_dir == large_dir:
        assert area_under_curve(scored, "went_up", "p_up") >= 0.72


def test_direction_forecast_has_no_lookahead_bias(spark, small_dir):
    data = SnapshotTickData(spark, small_dir)
    noon = F.lit(str(make_timestamp(7200))).cast("timestamp_ntz")
    perturbed_price = F.when(F.col("event_tm") > noon, 2 * F.col("trade_pr")).otherwise(
        F.col("trade_pr")
    )
    baseline, perturbed = (
        {
            row[:4]: row.p_up
            for row in predict_direction(data.quotes(), trades_df, DAY).collect()
            if row[3] <= make_timestamp(7200)
        }
        for trades_df in (
            data.trades(),
            data.trades().withColumn("trade_pr", perturbed_price),
        )
    )
    assert len(baseline) > 100
    assert {key: perturbed[key] for key in baseline} == pytest.approx(
        baseline, abs=1e-6
    )


def test_predicts_corrections_on_held_out_days(spark, data_dir, large_dir):
    scored = run_and_verify_query(
        estimates.correction_risk, estimates_sql.LATER_CORRECTIONS, spark, data_dir
    )
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())
    if data_dir == large_dir:
        assert area_under_curve(scored, "corrected", "risk") >= 0.65


def generate_outlier_feed_reports():
    """Generate a day of trades for 40 feeds, with a correction rate of 100% for the smallest and about 2% for the rest."""
    feed_sizes = {f"X{i}": 60 + i for i in range(40)}
    originals = [
        make_trade(i, 10, day=days_before(1), seq=i, exchange=name)
        for name in feed_sizes
        for i in range(feed_sizes[name])
    ]
    trades_to_correct = [
        trade
        for trade in originals
        if trade["exchange"] == "X0" or trade["event_seq_nb"] % 50 == 7
    ]
    return originals + [
        {**trade, "trade_pr": 11, "arrival_tm": make_timestamp(0)}
        for trade in trades_to_correct
    ]


def test_learns_correction_rate_of_smallest_feed(spark):
    current_day_trades = [make_trade(0, 10, exchange=name) for name in ("X0", "X1")]
    scored_df = predict_corrections(
        records(spark, *generate_outlier_feed_reports(), *current_day_trades), DAY
    )
    outlier_feed_risk, normal_feed_risk = values(scored_df, "risk", order=["exchange"])
    assert outlier_feed_risk > 0.5 and normal_feed_risk < 0.1


def test_correction_risk_has_no_leakage_from_later_arrivals(spark, small_dir):
    versions_df = SnapshotTickData(spark, small_dir).accepted_records()
    day = date(2020, 8, 11)
    cutoff_filter = (F.col("trade_dt") < day) | (
        F.col("arrival_tm") <= F.expr(f"TIMESTAMP_NTZ '{day} 12:00:00'")
    )
    noon_risks, final_risks = (
        {row[:6]: row.risk for row in predict_corrections(input_df, day).collect()}
        for input_df in (versions_df.where(cutoff_filter), versions_df)
    )
    assert 100 < len(noon_risks) < len(final_risks)
    assert noon_risks == pytest.approx(
        {key: final_risks[key] for key in noon_risks}, abs=1e-6
    )


def test_activity_forecast_outperforms_previous_day_baseline(
    spark, data_dir, large_dir
):
    forecasts = run_and_verify_query(
        estimates.trade_count_forecast, estimates_sql.RUN_DAY_COUNTS, spark, data_dir
    ).to_pylist()
    assert all(0 <= row["forecast"] < np.inf for row in forecasts)
    if data_dir == large_dir:
        history = run_sql(estimates_sql.HALF_HOUR_COUNTS, data_dir).to_pylist()
        baseline = {
            (row["symbol"], row["slot_start"] + timedelta(days=1)): row["actual"]
            for row in history
        }
        baseline_sse = sum(
            (row["actual"] - baseline.get((row["symbol"], row["slot_start"]), 0)) ** 2
            for row in forecasts
        )
        assert (
            sum((row["actual"] - row["forecast"]) ** 2 for row in forecasts)
            <= 0.85 * baseline_sse
        )


def test_activity_forecast_has_no_leakage_from_target_day(spark, small_dir):
    trades_df = SnapshotTickData(spark, small_dir).trades()
    with_target_day, without_target_day = (
        values(
            forecast_trade_counts(input_df, DAY),
            "forecast",
            order=("symbol", "slot_start"),
        )
        for input_df in (trades_df, trades_df.where(F.col("trade_dt") < DAY))
    )
    assert with_target_day == pytest.approx(without_target_day)


def compute_inertia(points, labels) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def find_min_inertia(points, restarts=200) -> float:
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_liquidity_tiers_have_low_inertia_and_are_ordered_by_activity(
    spark, data_dir, empty_dir
):
    symbols = run_and_verify_query(
        estimates.liquidity_clusters, estimates_sql.LIQUIDITY_MEASURES, spark, data_dir
    )
    if data_dir != empty_dir:
        log_features = np.log(
            [symbols[name].to_numpy() for name in ("quotes", "spread_bps", "depth")]
        ).T
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        tiers = symbols["tier"].to_numpy()
        activity = [
            symbols["quotes"].to_numpy()[tiers == tier].mean() for tier in (1, 2, 3, 4)
        ]
        assert set(tiers) == {1, 2, 3, 4} and activity == sorted(activity, reverse=True)
        assert compute_inertia(points, tiers) <= 1.25 * find_min_inertia(points)


def test_symbols_with_identical_features_share_first_tier(spark):
    quotes_df = quotes(
        spark, *(quote(i, symbol=symbol) for symbol in "ABC" for i in range(20))
    )
    assert values(assign_liquidity_tiers(quotes_df), "tier", order=()) == [1, 1, 1]


def test_every_quote_gets_a_finite_anomaly_score(spark, data_dir, large_dir):
    scored = run_and_verify_query(
        estimates.quote_anomaly_scores, estimates_sql.SCORED_QUOTES, spark, data_dir
    )
    assert np.isfinite(scored["score"].to_numpy()).all()
    if data_dir == large_dir:
        assert 0 < scored["review"].to_numpy().mean() < 0.01


def test_anomalies_are_scored_against_per_symbol_baseline(spark):
    def make_normal_quote(time_offset, symbol, spread):
        return quote(
            time_offset,
            100.0,
            round(100 + spread * rng.uniform(0.8, 1.2), 4),
            symbol=symbol,
        )

    rng = random.Random(2)
    normal_quotes = [
        make_normal_quote(i, symbol, spread)
        for symbol, spread in (("AAA", 0.02), ("WIDE", 2))
        for i in range(300)
    ]
    anomalous_quotes = [
        quote(400, 99.0, 101.0),
        quote(401, 100.0, 100.02, bid_size=90_000),
        quote(402, 110.0, 110.02),
    ]
    scored_df = score_quotes(
        quotes(spark, *normal_quotes, *anomalous_quotes),
        trades(spark, make_trade(0, 100.01)),
    )
    assert values(scored_df.where("review"), "reason") == [
        "spread",
        "bid_size",
        "price",
    ]
