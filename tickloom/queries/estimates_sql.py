"""DuckDB reference SQL for ``estimates``: the exact values that sketches approximate and the rows that models score."""

from tickloom.queries.shared_sql import (
    NEWEST_FIRST,
    PRICED_TRADES,
    QUOTES,
    RECORD_KEY,
    RECORDS,
    SESSION,
    TICKS,
    VALUE_COLUMNS,
    ascending,
    same_session,
)

_VALID = "0 < bid_pr AND bid_pr <= ask_pr"
_SPREAD = "20000 * (ask_pr - bid_pr) / (ask_pr + bid_pr)"
_ON_FEED_DAY = "trade_dt IS NOT NULL AND exchange IS NOT NULL"

SORTED_SPREADS = f"""
    SELECT exchange, trade_dt, list_sort(list({_SPREAD})) AS spreads FROM daily_quote WHERE {_VALID} AND {_ON_FEED_DAY}
    GROUP BY exchange, ROLLUP (trade_dt)"""

DISTINCT_COUNTS = f"""
    SELECT exchange, trade_dt, count(*) AS received, count(DISTINCT row({RECORD_KEY})) AS records,
        count(DISTINCT symbol) AS symbols
    FROM {RECORDS} WHERE {_ON_FEED_DAY} GROUP BY ROLLUP (exchange, trade_dt) HAVING received > 0"""

HEAVY_SYMBOLS = f"""
    SELECT symbol, count(*) AS ticks, (sum(count(*)) OVER ())::BIGINT AS total_ticks
    FROM {TICKS} WHERE symbol IS NOT NULL GROUP BY symbol QUALIFY 50 * ticks >= total_ticks"""

QUOTE_POPULATION = f"""
    SELECT *, count(*) OVER (PARTITION BY trade_dt, symbol) AS population
    FROM (SELECT DISTINCT {SESSION}, event_tm, event_seq_nb, bid_pr, ask_pr FROM daily_quote)
    WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL"""

LATER_DIRECTIONS = f"""
    WITH moments AS (
        SELECT {SESSION}, event_tm, list(trade_pr ORDER BY {ascending("event_seq_nb, trade_pr")}) AS prices
        FROM {PRICED_TRADES} GROUP BY ALL)
    SELECT q.*, n.prices[1] > p.prices[-1] AS went_up
    FROM (SELECT DISTINCT {SESSION}, event_tm FROM {QUOTES} WHERE {_VALID} AND trade_dt >= DATE '2020-08-05') q
    ASOF JOIN moments p ON {same_session("p", "q")} AND q.event_tm >= p.event_tm
    ASOF JOIN moments n ON {same_session("n", "q")} AND q.event_tm < n.event_tm
    WHERE n.prices[1] <> p.prices[-1]"""

LATER_CORRECTIONS = f"""
    SELECT {RECORD_KEY}, versions[1] IS DISTINCT FROM versions[-1] AS corrected
    FROM (
        SELECT {RECORD_KEY}, list(struct_pack({VALUE_COLUMNS}) ORDER BY {NEWEST_FIRST}) AS versions FROM {RECORDS}
        WHERE trade_dt >= DATE '2020-08-11' AND COLUMNS('symbol|exchange|event_|arrival_tm') IS NOT NULL
        GROUP BY ALL)"""

HALF_HOUR_COUNTS = """
    SELECT symbol, time_bucket(INTERVAL 30 MINUTES, event_tm) AS slot_start, count(*) AS actual FROM daily_trade
    WHERE symbol IS NOT NULL AND event_tm >= trade_dt + INTERVAL 570 MINUTES AND event_tm < trade_dt + INTERVAL 16 HOURS
    GROUP BY ALL"""

RUN_DAY_COUNTS = f"""
    WITH counts AS ({HALF_HOUR_COUNTS}),
    grid AS (
        SELECT DISTINCT symbol, TIMESTAMP '2020-08-06 09:30:00' + to_minutes(30 * range) AS slot_start
        FROM counts, range(13) WHERE counts.slot_start < DATE '2020-08-06')
    SELECT symbol, slot_start, coalesce(actual, 0) AS actual FROM grid LEFT JOIN counts USING (symbol, slot_start)"""

LIQUIDITY_MEASURES = f"""
    SELECT symbol, count(*) AS quotes, avg({_SPREAD}) AS spread_bps, avg(bid_size::BIGINT + ask_size) AS depth
    FROM daily_quote WHERE symbol IS NOT NULL AND 0 < bid_pr AND bid_pr < ask_pr AND bid_size > 0 AND ask_size > 0
    GROUP BY symbol HAVING quotes >= 20"""

SCORED_QUOTES = f"SELECT {SESSION}, event_tm, event_seq_nb, bid_pr, bid_size, ask_pr, ask_size FROM daily_quote"
