"""DuckDB reference SQL for the ``analytical`` queries."""

from tickloom.queries.shared_sql import (
    HAS_SESSION_AND_TIME,
    LAST_HALF_HOUR,
    RECORD_KEY,
    RECORDS,
    SESSION,
    TICKS,
    TRADES,
    analytical_rows,
    ascending,
    descending,
    latest_versions,
    mean_price,
    filter_by_type,
    prior_close,
    same_session,
)

_QUOTE_COLUMNS = (
    "q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr"
)
_TRADE_ORDER = "t.event_tm, t.event_seq_nb, t.trade_pr"
_LAST_12_HOURS = f"PARTITION BY {SESSION} ORDER BY date_trunc('second', event_tm) RANGE INTERVAL 12 HOURS PRECEDING"
_QUOTED_SESSIONS = f"""(
    SELECT DISTINCT {SESSION} FROM daily_quote
    WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL)"""

ANALYTICS_OF_ALL_DAYS = f"SELECT * FROM {analytical_rows('daily_quote', 'daily_trade')}"

ANALYTICS_OF_RUN_DAY = f"{ANALYTICS_OF_ALL_DAYS} WHERE trade_dt = DATE '2020-08-06'"

RESTATED_QUOTES = f"""
    WITH stored AS MATERIALIZED (SELECT * FROM {latest_versions(TICKS)} WHERE {HAS_SESSION_AND_TIME}),
    merged AS MATERIALIZED {latest_versions(f"({TICKS} UNION ALL BY NAME {RECORDS})")}
    SELECT n.trade_dt, n.symbol, n.exchange, n.event_tm, n.event_seq_nb,
        o.last_trade_pr AS old_last_trade_pr, n.last_trade_pr,
        o.last_mov_avg_pr AS old_last_mov_avg_pr, n.last_mov_avg_pr, o.close_pr AS old_close_pr, n.close_pr
    FROM {analytical_rows(filter_by_type("stored", "Q"), filter_by_type("stored", "T"))} o
    JOIN {analytical_rows(filter_by_type("stored", "Q"), filter_by_type("merged", "T"))} n
        ON {same_session("o", "n")} AND o.event_tm = n.event_tm AND o.event_seq_nb IS NOT DISTINCT FROM n.event_seq_nb
    WHERE o.last_trade_pr IS DISTINCT FROM n.last_trade_pr OR o.last_mov_avg_pr IS DISTINCT FROM n.last_mov_avg_pr
        OR o.close_pr <> n.close_pr"""

MOVING_AVERAGES = f"SELECT {RECORD_KEY}, trade_pr, {mean_price(LAST_HALF_HOUR)} AS mov_avg_pr FROM {TRADES}"

LEGACY_MOVING_AVERAGES = f"SELECT {RECORD_KEY}, trade_pr, {mean_price(_LAST_12_HOURS)} AS mov_avg_pr FROM {TRADES}"

LEGACY_ANALYTICS = f"""
    WITH averaged AS MATERIALIZED ({LEGACY_MOVING_AVERAGES} WHERE trade_dt = DATE '2020-08-06'),
    closing AS (
        SELECT symbol, exchange, trade_pr FROM {TRADES} WHERE trade_dt = DATE '2020-08-05'
        QUALIFY rank() OVER (PARTITION BY symbol, exchange ORDER BY event_tm DESC) = 1)
    SELECT {RECORD_KEY}, coalesce(c.trade_pr, 0) AS close_pr, bid_pr, bid_size, ask_pr, ask_size,
        (SELECT t.trade_pr FROM averaged t
         WHERE t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm >= q.event_tm AND t.trade_pr IS NOT NULL
         ORDER BY {ascending(_TRADE_ORDER)} LIMIT 1) AS last_trade_pr,
        (SELECT arg_min(t.mov_avg_pr, t.event_tm) FROM averaged t
         WHERE t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm >= q.event_tm) AS last_mov_avg_pr,
        bid_pr - close_pr AS bid_pr_mv, ask_pr - close_pr AS ask_pr_mv, trade_dt AS partition_date
    FROM daily_quote q LEFT JOIN closing c USING (symbol, exchange)"""

RULE_CHANGES = f"""
    WITH documented AS (
        SELECT DISTINCT row({SESSION}, event_tm) AS moment, last_trade_pr, last_mov_avg_pr, close_pr
        FROM ({ANALYTICS_OF_ALL_DAYS})),
    compared AS (
        SELECT exchange, l.last_trade_pr IS DISTINCT FROM d.last_trade_pr AS other_price,
            l.last_mov_avg_pr IS DISTINCT FROM d.last_mov_avg_pr AS other_average,
            l.close_pr <> d.close_pr AS other_close
        FROM ({LEGACY_ANALYTICS}) l JOIN documented d ON moment IS NOT DISTINCT FROM row({SESSION}, event_tm))
    SELECT exchange, (SELECT count(*) FROM daily_quote q WHERE q.exchange IS NOT DISTINCT FROM c.exchange) AS quotes,
        count(*) AS legacy_rows, count(*) FILTER (other_price) AS price_changed,
        count(*) FILTER (other_average) AS average_changed, count(*) FILTER (other_close) AS close_changed,
        count(*) FILTER (other_price OR other_average OR other_close) AS rows_changed
    FROM compared c GROUP BY exchange"""

CLOSING_TRADES = f"""
    SELECT {SESSION}, event_tm, event_seq_nb, trade_pr, trade_size,
        row_number() OVER (PARTITION BY {SESSION} ORDER BY {descending(f"{_TRADE_ORDER}, trade_size")}) = 1 AS is_close
    FROM {TRADES} t QUALIFY event_tm = max(event_tm) OVER (PARTITION BY {SESSION})"""

TRADING_DAY_CLOSES = (
    f"SELECT q.*, close_dt, close_pr FROM {_QUOTED_SESSIONS} q {prior_close(TRADES)}"
)

CALENDAR_DAY_CLOSES = f"""
    SELECT q.*, close_tm, close_pr FROM {_QUOTED_SESSIONS} q {prior_close(TRADES, days=1)} WHERE close_tm IS NOT NULL"""

QUOTE_MOVEMENTS = f"""
    SELECT {_QUOTE_COLUMNS}, close_pr, bid_pr - close_pr AS bid_pr_mv, ask_pr - close_pr AS ask_pr_mv,
        CASE WHEN close_pr > 0 THEN 100 * bid_pr_mv / close_pr END AS bid_mv_pct,
        CASE WHEN close_pr > 0 THEN 100 * ask_pr_mv / close_pr END AS ask_mv_pct
    FROM daily_quote q {prior_close(TRADES)}"""

ADJUSTED_MOVEMENTS = f"""
    SELECT *, close_pr * adj_factor AS adj_close_pr,
        bid_pr - adj_close_pr AS bid_pr_mv, ask_pr - adj_close_pr AS ask_pr_mv
    FROM (
        SELECT {_QUOTE_COLUMNS}, close_dt, coalesce(c.close_pr, 0) AS close_pr, coalesce((
            SELECT product(price_factor) FROM (SELECT DISTINCT * FROM corporate_actions WHERE price_factor > 0) a
            WHERE a.symbol = q.symbol AND effective_dt > close_dt AND effective_dt <= q.trade_dt), 1) AS adj_factor
        FROM daily_quote q {prior_close(TRADES)})"""

PREVIOUS_TRADES = f"""
    SELECT {_QUOTE_COLUMNS}, m.*, epoch_us(q.event_tm) - epoch_us(last_trade_tm) AS age_us
    FROM daily_quote q LEFT JOIN LATERAL (
        SELECT t.trade_pr AS last_trade_pr, t.event_tm AS last_trade_tm FROM {TRADES} t
        WHERE {same_session("t", "q")} AND t.event_tm < q.event_tm AND t.trade_pr IS NOT NULL
        ORDER BY {descending(_TRADE_ORDER)} LIMIT 1) m ON true"""

NEXT_TRADES = f"""
    SELECT {_QUOTE_COLUMNS}, m.*, epoch_us(next_trade_tm) - epoch_us(q.event_tm) AS wait_us
    FROM daily_quote q LEFT JOIN LATERAL (
        SELECT t.trade_pr AS next_trade_pr, t.event_tm AS next_trade_tm FROM {TRADES} t
        WHERE {same_session("t", "q")} AND t.event_tm >= q.event_tm AND t.trade_pr IS NOT NULL
        ORDER BY {ascending(_TRADE_ORDER)} LIMIT 1) m ON true"""

CONSOLIDATED_TRADES = f"""
    SELECT {_QUOTE_COLUMNS}, m.* FROM daily_quote q LEFT JOIN LATERAL (
        SELECT t.trade_pr AS last_trade_pr, t.event_tm AS last_trade_tm, t.exchange AS last_trade_exchange
        FROM {TRADES} t WHERE t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.trade_pr IS NOT NULL
            AND t.event_tm BETWEEN q.event_tm - INTERVAL 30 MINUTES AND q.event_tm
        ORDER BY {descending("t.event_tm, t.exchange, t.event_seq_nb, t.trade_pr")} LIMIT 1) m ON true"""

AVERAGES_AT_QUOTES = f"""
    SELECT {_QUOTE_COLUMNS}, m.* FROM daily_quote q, LATERAL (
        SELECT count(t.trade_pr) AS trades, {mean_price()} AS mov_avg_pr FROM {TRADES} t
        WHERE {same_session("t", "q")} AND t.event_tm BETWEEN q.event_tm - INTERVAL 30 MINUTES AND q.event_tm) m"""
