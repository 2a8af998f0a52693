"""Test that skew-handling operators match plain Python results and distribute rows across tasks."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sessions import get_query_plan, create_test_session
from tests.ticks import DAY
from tickloom.operators.components import connected_components
from tickloom.operators.cuts import SplitPoints
from tickloom.operators.enrichment import (
    legacy_quote_analytics,
    quote_analytics,
    with_previous_trade,
)
from tickloom.operators.moving import moving_average
from tickloom.operators.price_moves import closing_anchors
from tickloom.operators.spreading import LookupTable, with_round_robin_salt
from tickloom.operators.tape import interleave_ticks
from tickloom.operators.timeline import Timeline, latest
from tickloom.settings import HEAVY_KEY_ROWS, MAX_BROADCAST_BYTES, TASK_ROWS
from tickloom.sources.tick_data import SnapshotTickData

AGGREGATE_FUNCTIONS = {
    "total": (F.sum, sum),
    "least": (F.min, min),
    "greatest": (F.max, max),
    "last": (latest, lambda v: v[-1]),
}
SCHEMA = "key string, position int, nb int, value int"


def build_aggregates():
    return {
        name: (spark_agg, F.col("value"))
        for name, (spark_agg, _) in AGGREGATE_FUNCTIONS.items()
    }


def generate_skewed_rows(hot_positions=(None, 40, 40)):
    """Generate rows with two hot keys (one null), duplicate positions and long runs of null values."""
    rng, rows = random.Random(3), []
    for i in range(1200):
        position = rng.choice([*hot_positions, *(rng.randrange(400) for _ in range(5))])
        value = (
            None
            if rng.random() < 0.3 or 100 < (position or 0) < 160
            else rng.randrange(-50, 50)
        )
        rows.append(
            (
                rng.choice(["heavy"] * 30 + [None] * 20 + [f"light {i % 5}"]),
                position,
                i,
                value,
            )
        )
    return rows


def place(row, descending):
    position = -1 if row[1] is None else row[1]
    return (-position, -row[2]) if descending else (position, row[2])


def compute_expected_aggregates(rows, descending):
    values = [
        row[3]
        for row in sorted(rows, key=lambda row: place(row, descending))
        if row[3] is not None
    ]
    return {
        name: python_agg(values) if values else None
        for name, (_, python_agg) in AGGREGATE_FUNCTIONS.items()
    }


def build_timeline(df, descending):
    timeline = Timeline.measure(df, ["key"], "position")
    assert timeline.is_cut == (
        df.sparkSession.conf.get(HEAVY_KEY_ROWS, None) is not None
    )
    return timeline.reversed() if descending else timeline


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    "rows",
    [generate_skewed_rows(), generate_skewed_rows(())],
    ids=["heavy positions", "even positions"],
)
def test_running_aggregates_including_current_position(either_plan, rows, descending):
    df = either_plan.createDataFrame(rows, SCHEMA)
    result = (
        build_timeline(df, descending)
        .through(df, build_aggregates(), tie_break=["nb"])
        .collect()
    )
    assert Counter(row[:4] for row in result) == Counter(rows)
    last_row_by_position = {
        row[:2]: row for row in sorted(result, key=lambda row: place(row, descending))
    }
    for row in last_row_by_position.values():
        window_rows = [
            other
            for other in rows
            if other[0] == row[0] and place(other, descending) <= place(row, descending)
        ]
        assert {
            name: row[name] for name in AGGREGATE_FUNCTIONS
        } == compute_expected_aggregates(window_rows, descending)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_excluding_current_position(either_plan, descending):
    rows = list({row[:2]: row for row in generate_skewed_rows()}.values())
    timeline = build_timeline(
        either_plan.createDataFrame(generate_skewed_rows(), SCHEMA), descending
    )
    result = timeline.before(
        either_plan.createDataFrame(rows, SCHEMA), build_aggregates()
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        window_rows = [
            other
            for other in rows
            if other[0] == row[0] and place(other, descending) < place(row, descending)
        ]
        assert {
            name: row[name] for name in AGGREGATE_FUNCTIONS
        } == compute_expected_aggregates(window_rows, descending)


@pytest.mark.parametrize("descending", [False, True])
def test_duplicates_get_consecutive_row_numbers(either_plan, descending):
    rows = generate_skewed_rows()
    count_by_key = Counter()
    expected = Counter()
    for key, position, *_ in sorted(rows, key=lambda row: place(row, descending)):
        count_by_key[key] += 1
        expected[key, position, count_by_key[key]] += 1
    df = either_plan.createDataFrame(rows, SCHEMA)
    assert (
        Counter(
            map(tuple, build_timeline(df, descending).numbered(df, "number").collect())
        )
        == expected
    )


@pytest.mark.parametrize(
    "heavy_time", ["id", "0"], ids=["one session", "copies of one row"]
)
@pytest.mark.parametrize(
    "operator",
    [
        moving_average,
        lambda ticks: quote_analytics(ticks, ticks),
        lambda ticks: interleave_ticks(ticks, ticks),
    ],
    ids=["moving_average", "quote_analytics", "interleave"],
)
def test_hot_key_is_split_across_tasks(spark, operator, heavy_time):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    ticks = create_test_session(spark, {HEAVY_KEY_ROWS: 500, **shuffle_conf}).range(
        0, 24_000, numPartitions=2
    )
    ticks = ticks.selectExpr(
        "DATE '2020-08-06' AS trade_dt",
        "if(id < 8000, 'HEAVY', string(id % 500)) AS symbol",
        f"TIMESTAMP_NTZ '2020-08-06 09:30:00' + INTERVAL 1 SECOND * if(id < 8000, {heavy_time}, id) AS event_tm",
        "'T' AS rec_type",
        "'NORTHX' AS exchange",
        *(
            f"1 AS {name}"
            for name in ("event_seq_nb", "trade_size", "bid_size", "ask_size")
        ),
        *(f"10D AS {name}" for name in ("trade_pr", "bid_pr", "ask_pr")),
    )
    rows_per_task = Counter(
        operator(ticks)
        .withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert max(rows_per_task.values()) < 0.17 * rows_per_task.total()


def generate_ticks(session, num_rows, symbol_expr, day=f"DATE '{DAY}'", second="id"):
    return session.range(0, num_rows, numPartitions=2).selectExpr(
        f"{day} AS trade_dt",
        f"string({symbol_expr}) AS symbol",
        f"CAST({day} AS TIMESTAMP_NTZ) + INTERVAL 1 SECOND * {second} AS event_tm",
        "'T' AS rec_type",
        "'NORTHX' AS exchange",
        *(
            f"1 AS {name}"
            for name in ("event_seq_nb", "trade_size", "bid_size", "ask_size")
        ),
        *(f"double(id + 1) AS {name}" for name in ("trade_pr", "bid_pr", "ask_pr")),
    )


@pytest.mark.parametrize("count", [6_000, 24_000])
def test_asof_join_partition_size_stays_bounded_as_input_grows(spark, count):
    ticks = generate_ticks(
        create_test_session(spark, {TASK_ROWS: 1000, HEAVY_KEY_ROWS: 2000}),
        count,
        "id DIV 10",
    )
    partition_ids = (
        quote_analytics(ticks, ticks)
        .withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert len(partition_ids) == count
    assert max(Counter(partition_ids).values()) < 1000


def test_quote_fanout_from_tied_closes_is_distributed_across_tasks(spark):
    session = create_test_session(spark, {TASK_ROWS: 500, HEAVY_KEY_ROWS: 1000})
    tied_closes = generate_ticks(session, 100, "0", day=f"DATE '{DAY}' - 1", second="0")
    trades = tied_closes.union(generate_ticks(session, 1, "0", second="5999"))
    rows = legacy_quote_analytics(
        generate_ticks(session, 12_000, "id % 100"), trades, DAY
    )
    rows = rows.withColumn("task", F.spark_partition_id()).collect()
    fanout_rows = [
        (i + 1, close, 1 if i < 6000 else None)
        for i in range(0, 12_000, 100)
        for close in range(1, 101)
    ]
    unmatched_rows = [(i + 1, 0, None) for i in range(12_000) if i % 100]
    assert Counter(
        (row.bid_pr, row.close_pr, row.last_trade_pr) for row in rows
    ) == Counter(fanout_rows + unmatched_rows)
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_round_robin_salt_is_independent_of_row_order_within_partition(spark):
    rows = [(i % 7 or None, (None, 1, 5)[i % 3]) for i in range(315)]
    original_counts, reordered_counts = (
        Counter(
            with_round_robin_salt(
                spark.createDataFrame(data, "value int, lanes int").coalesce(1),
                "lanes",
                "lane",
            ).collect()
        )
        for data in (rows, random.Random(1).sample(rows, len(rows)))
    )
    assert original_counts == reordered_counts
    assert [original_counts[1, 5, salt] for salt in range(5)] == [3] * 5


def test_unskewed_data_uses_one_shuffle_and_no_join(spark, small_dir):
    data = SnapshotTickData(spark, small_dir)
    for df in (
        moving_average(data.trades()),
        with_previous_trade(data.quotes(), data.trades()),
    ):
        plan = get_query_plan(df)
        assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
            1,
            1,
            0,
        )


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    session = create_test_session(spark, {MAX_BROADCAST_BYTES: limit})
    joined = LookupTable(
        session.range(0, 20, 2).selectExpr("id", "-id AS found"), ["id"]
    ).join(session.range(4), "left")
    assert join in get_query_plan(joined)
    assert dict(joined.collect()) == {0: 0, 1: None, 2: -2, 3: None}


def test_lookup_too_large_to_broadcast_salts_only_hot_key(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    session = create_test_session(
        spark, {MAX_BROADCAST_BYTES: 0, HEAVY_KEY_ROWS: 100, **shuffle_conf}
    )
    skewed_df = session.range(30_000).selectExpr(
        "id AS nb", "if(id < 10000, 0, id % 3000) AS id"
    )
    joined = (
        LookupTable(session.range(3000), ["id"])
        .join(skewed_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    tasks_per_key = Counter(key for key, _ in {(row.id, row.task) for row in joined})
    assert (
        len(joined) == 30_000
        and tasks_per_key.pop(0) > 32
        and set(tasks_per_key.values()) == {1}
    )


def test_quote_analytics_estimates_split_points_once(spark, small_dir, monkeypatch):
    data = SnapshotTickData(spark, small_dir)
    calls = []
    original_estimate = SplitPoints.estimate
    monkeypatch.setattr(
        SplitPoints,
        "estimate",
        lambda *args: calls.append(args) or original_estimate(*args),
    )
    quote_analytics(data.quotes(), data.trades())
    assert len(calls) == 1


@settings(deadline=None, database=None)
@given(st.lists(st.integers(80, 120), max_size=30), st.integers(0, 130))
def test_closing_anchors_match_sequential_scan_for_any_opening_anchor(prices, opening):
    anchor, threshold = opening, Fraction(1, 20)
    for price in prices:
        anchor = price if abs(price - anchor) >= threshold * anchor else anchor
    matched_anchors = [
        closing
        for low, high, closing in closing_anchors(prices, threshold)
        if low <= opening <= high
    ]
    assert (matched_anchors or [opening]) == [anchor]


def test_connected_components_resolves_long_chains(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), (101, 100), (101, 100), (200, 200)]
    roots = connected_components(
        spark.createDataFrame(edges, "node int, root int")
    ).collect()
    assert sorted(roots) == [*((node, 0) for node in range(1, 60)), (101, 100)]
