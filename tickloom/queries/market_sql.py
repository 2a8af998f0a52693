"""DuckDB SQL equivalents of the ``market`` queries."""

from tickloom.queries.shared_sql import (
    HAS_SESSION_AND_TIME,
    PRICED_TRADES,
    QUOTES,
    SESSION,
    SIZED_TRADES,
    TICKS,
    VALUE_COLUMNS,
    ascending,
    descending,
    same_session,
    price_units,
)

_QUOTE_ORDER = "q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr"
_TWICE_MID = f"{price_units('bid_pr')} + {price_units('ask_pr')}"
_VALID = "0 < bid_pr AND bid_pr <= ask_pr"
_QUOTE_INTERVALS = f"""(
    SELECT *, lead(event_tm, 1, 'infinity') OVER (PARTITION BY {SESSION} ORDER BY {ascending(_QUOTE_ORDER)}) AS until
    FROM {QUOTES} q)"""
_RETURNS = f"""(
    SELECT *, ln(level / lag(level) OVER (PARTITION BY symbol, trade_dt ORDER BY slot)) AS r
    FROM (
        SELECT symbol, trade_dt, time_bucket(INTERVAL 30 MINUTES, event_tm) AS slot, median({_TWICE_MID}) AS level
        FROM daily_quote WHERE {_VALID} AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
        GROUP BY ALL))"""


def _last_valid_quote(condition: str) -> str:
    return f"""LATERAL (
        SELECT bid_pr, ask_pr, {_TWICE_MID} AS mid FROM {QUOTES} q
        WHERE {_VALID} AND {same_session("q", "t")} AND {condition} ORDER BY {descending(_QUOTE_ORDER)} LIMIT 1)"""


TICK_TAPE = f"""
    SELECT {SESSION}, row_number() OVER (
            PARTITION BY {SESSION} ORDER BY event_tm, rec_type DESC, {ascending(f"event_seq_nb, {VALUE_COLUMNS}")}) AS tape_nb,
        rec_type, event_tm, event_seq_nb, {VALUE_COLUMNS}
    FROM {TICKS} WHERE {HAS_SESSION_AND_TIME}"""

TRADE_SIDES = f"""
    SELECT {SESSION}, event_tm, event_seq_nb, trade_pr, bid_pr, ask_pr,
        CASE WHEN 2 * price > mid THEN 'buy' WHEN 2 * price < mid THEN 'sell'
            WHEN trade_pr > other_pr THEN 'buy' WHEN trade_pr < other_pr THEN 'sell' END AS side,
        CASE WHEN 2 * price <> mid THEN 'quote' WHEN other_pr IS NOT NULL THEN 'tick' END AS basis
    FROM {PRICED_TRADES} t LEFT JOIN {_last_valid_quote("q.event_tm < t.event_tm")} ON true
    LEFT JOIN LATERAL (
        SELECT e.trade_pr AS other_pr FROM {PRICED_TRADES} e
        WHERE {same_session("e", "t")} AND e.event_tm < t.event_tm AND e.trade_pr <> t.trade_pr
        ORDER BY {descending("e.event_tm, e.event_seq_nb, e.trade_pr")} LIMIT 1) ON true"""

EXECUTION_COSTS = f"""
    SELECT {SESSION}, count(*) AS trades,
        sum(trade_size * (20000 * abs(2 * price - now.mid) / now.mid)) / sum(trade_size) AS effective_bps,
        sum(trade_size * (10000 * abs(later.mid - now.mid) / now.mid)) / sum(trade_size) AS drift_bps
    FROM {SIZED_TRADES} t, {_last_valid_quote("q.event_tm < t.event_tm")} now,
        {_last_valid_quote("q.event_tm <= t.event_tm + INTERVAL 5 MINUTES")} later
    GROUP BY ALL"""

TIME_WEIGHTED_SPREADS = f"""
    SELECT {SESSION}, sum(stood)::BIGINT AS quoted_us,
        sum(stood * ({price_units("ask_pr")} - {price_units("bid_pr")})) / (10000 * quoted_us) AS avg_spread
    FROM (
        SELECT *, epoch_us(least(until, trade_dt + INTERVAL 16 HOURS))
            - epoch_us(greatest(event_tm, trade_dt + INTERVAL 570 MINUTES)) AS stood
        FROM {_QUOTE_INTERVALS})
    WHERE {_VALID} AND stood > 0 GROUP BY {SESSION}"""

BEST_QUOTES = f"""
    SELECT trade_dt, symbol, m.event_tm,
        max(bid_pr) FILTER (bid_pr > 0) AS best_bid_pr,
        first(exchange ORDER BY bid_pr DESC, exchange) FILTER (bid_pr > 0) AS bid_exchange,
        min(ask_pr) FILTER (ask_pr > 0) AS best_ask_pr,
        first(exchange ORDER BY ask_pr, exchange) FILTER (ask_pr > 0) AS ask_exchange,
        coalesce(best_bid_pr > best_ask_pr, false) AS crossed
    FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM {QUOTES}) m JOIN {_QUOTE_INTERVALS} s USING (trade_dt, symbol)
    WHERE s.event_tm <= m.event_tm AND m.event_tm < s.until GROUP BY trade_dt, symbol, m.event_tm"""

TRADE_THROUGHS = f"""
    SELECT {SESSION}, event_tm, event_seq_nb, trade_pr, trade_size, away.* FROM {PRICED_TRADES} t, LATERAL (
        SELECT max(bid_pr) FILTER (bid_pr > 0) AS away_bid_pr, min(ask_pr) FILTER (ask_pr > 0) AS away_ask_pr
        FROM {_QUOTE_INTERVALS} s WHERE s.trade_dt = t.trade_dt AND s.symbol = t.symbol AND s.exchange <> t.exchange
            AND s.event_tm < t.event_tm AND t.event_tm <= least(s.until, s.event_tm + INTERVAL 60 SECONDS)) away
    WHERE trade_pr < away_bid_pr OR trade_pr > away_ask_pr"""

CORRELATED_PAIRS = f"""
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common, corr(a.r, b.r) AS correlation
    FROM {_RETURNS} a JOIN {_RETURNS} b USING (trade_dt, slot)
    WHERE a.symbol < b.symbol AND a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY ALL
    HAVING common >= 12 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.6"""

CORRELATED_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
        FROM ({CORRELATED_PAIRS}) WHERE common >= 20),
    reached AS (
        SELECT symbol AS start, symbol FROM {_RETURNS}
        UNION
        SELECT start, partner FROM reached JOIN links USING (symbol))
    SELECT start AS symbol, min(reached.symbol) AS group_symbol, count(*) AS group_size FROM reached GROUP BY start"""

MARKET_BETAS = f"""
    SELECT symbol, count(*) AS n, regr_slope(r, market) AS beta, corr(r, market) ** 2 AS r_squared
    FROM (SELECT *, avg(r) OVER (PARTITION BY trade_dt, slot) AS market FROM {_RETURNS} WHERE r IS NOT NULL)
    GROUP BY symbol HAVING n >= 12 AND min(r) < max(r) AND min(market) < max(market)"""
