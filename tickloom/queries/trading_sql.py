"""DuckDB SQL equivalents of the ``trading`` queries."""

from tickloom.queries.shared_sql import (
    LAST_HALF_HOUR,
    PRICED_TRADES,
    QUOTES,
    SESSION,
    SIZED_TRADES,
    ascending,
    prior_close,
    same_session,
    price_units,
)

_ORDER_BY_TRADE = f"ORDER BY {ascending('event_tm, event_seq_nb, trade_pr')}"
_NUMBERED_TRADES = f"(SELECT *, row_number() OVER (PARTITION BY {SESSION} {_ORDER_BY_TRADE}) AS nb FROM {PRICED_TRADES})"

BAR_AGGREGATES = f"""first(trade_pr {_ORDER_BY_TRADE}) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
    last(trade_pr {_ORDER_BY_TRADE}) AS close_pr, count(*) AS trades, sum(trade_size)::BIGINT AS volume"""

SESSION_BARS = f"""
    SELECT {SESSION}, {BAR_AGGREGATES}, sum(trade_pr * trade_size) / volume AS vwap
    FROM {SIZED_TRADES} GROUP BY {SESSION}"""

BIGGEST_MOVERS = f"""
    WITH changes AS (
        SELECT *, lag(close_pr) OVER days AS prior_close_pr, {price_units("prior_close_pr")} AS base,
            {price_units("close_pr")} - base AS change
        FROM (SELECT {SESSION}, last(trade_pr {_ORDER_BY_TRADE}) AS close_pr FROM {PRICED_TRADES} GROUP BY ALL)
        WINDOW days AS (PARTITION BY symbol, exchange ORDER BY trade_dt)
        QUALIFY trade_dt - lag(trade_dt) OVER days <= 7 AND change <> 0)
    SELECT * FROM (
        SELECT trade_dt, exchange, if(change > 0, 'up', 'down') AS direction,
            (SELECT count(*)::INT FROM changes o
             WHERE o.trade_dt = c.trade_dt AND o.exchange = c.exchange AND sign(o.change) = sign(c.change)
                AND (abs(o.change) * c.base, c.symbol) >= (abs(c.change) * o.base, o.symbol)) AS place,
            symbol, prior_close_pr, close_pr, 100 * change / base AS change_pct
        FROM changes c)
    WHERE place <= 5"""

REGULAR_HOURS_BARS = f"""
    WITH trades AS MATERIALIZED {SIZED_TRADES},
    bars AS (
        SELECT {SESSION}, time_bucket(INTERVAL 5 MINUTES, event_tm) AS bar_start, {BAR_AGGREGATES}
        FROM trades GROUP BY ALL),
    grid AS (
        SELECT *, (SELECT last(trade_pr {_ORDER_BY_TRADE}) FROM trades t
                   WHERE {same_session("t", "g")} AND t.event_tm < g.bar_start) AS carried
        FROM (SELECT DISTINCT {SESSION}, trade_dt + to_minutes(570 + 5 * range) AS bar_start FROM bars, range(78)) g)
    SELECT {SESSION}, bar_start, coalesce(open_pr, carried) AS open_pr, coalesce(high_pr, carried) AS high_pr,
        coalesce(low_pr, carried) AS low_pr, coalesce(close_pr, carried) AS close_pr,
        coalesce(trades, 0) AS trades, coalesce(volume, 0) AS volume
    FROM grid LEFT JOIN bars USING ({SESSION}, bar_start)"""

MOVING_RANGES = f"""
    SELECT DISTINCT trade_dt, symbol, event_tm, (sum(trade_size) OVER span)::BIGINT AS volume,
        sum(price * trade_size) OVER span / (10000 * volume) AS vwap,
        max(trade_pr) OVER span AS high_pr, min(trade_pr) OVER span AS low_pr
    FROM {SIZED_TRADES}
    WINDOW span AS (PARTITION BY trade_dt, symbol ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING)"""

CROSSOVERS = f"""
    SELECT {SESSION}, event_tm, if(gap > 0, 'up', 'down') AS direction, short_avg_pr, long_avg_pr
    FROM (
        SELECT DISTINCT {SESSION}, event_tm,
            sum(price) OVER short * count(*) OVER long - sum(price) OVER long * count(*) OVER short AS gap,
            avg(price) OVER short / 10000 AS short_avg_pr, avg(price) OVER long / 10000 AS long_avg_pr
        FROM {PRICED_TRADES}
        WINDOW short AS (PARTITION BY {SESSION} ORDER BY event_tm RANGE INTERVAL 5 MINUTES PRECEDING),
            long AS (PARTITION BY {SESSION} ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING))
    WHERE gap <> 0 QUALIFY sign(gap) <> lag(sign(gap)) OVER (PARTITION BY {SESSION} ORDER BY event_tm)"""

SESSION_RISK = f"""
    SELECT {SESSION}, count(*) AS slots, sqrt(sum(ln(price / previous) ** 2)) AS volatility,
        max((peak - price) / peak) AS max_drawdown
    FROM (
        SELECT *, lag(price) OVER slots AS previous, max(price) OVER slots AS peak
        FROM (
            SELECT {SESSION}, time_bucket(INTERVAL 5 MINUTES, event_tm) AS slot, last(trade_pr {_ORDER_BY_TRADE}) AS price
            FROM {PRICED_TRADES} GROUP BY ALL)
        WINDOW slots AS (PARTITION BY {SESSION} ORDER BY slot))
    GROUP BY ALL"""

VOLUME_ROLLUP = f"""
    WITH totals AS (
        SELECT (3 - grouping(trade_dt) - grouping(symbol) - grouping(exchange))::INT AS depth, {SESSION},
            count(*) AS trades, sum(trade_size)::BIGINT AS volume, sum(trade_pr * trade_size) AS turnover
        FROM daily_trade
        WHERE trade_pr > 0 AND trade_size > 0 AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
        GROUP BY ROLLUP ({SESSION}) HAVING trades > 0)
    SELECT t.*, t.volume / p.volume AS share FROM totals t JOIN totals p
        ON p.depth = greatest(t.depth - 1, 0) AND (p.depth < 1 OR p.trade_dt = t.trade_dt)
        AND (p.depth < 2 OR p.symbol = t.symbol)"""

EXPONENTIAL_AVERAGES = f"""
    WITH RECURSIVE numbered AS MATERIALIZED {_NUMBERED_TRADES},
    smoothed AS (
        SELECT {SESSION}, event_tm, nb, trade_pr AS ema_pr FROM numbered WHERE nb = 1
        UNION ALL
        SELECT {SESSION}, t.event_tm, t.nb, 0.9 * s.ema_pr + 0.1 * t.trade_pr
        FROM (SELECT * REPLACE (nb + 1 AS nb) FROM smoothed) s JOIN numbered t USING ({SESSION}, nb))
    SELECT {SESSION}, event_tm, arg_max(ema_pr, nb) AS ema_pr FROM smoothed GROUP BY ALL"""

SIGNIFICANT_MOVES = f"""
    WITH RECURSIVE numbered AS MATERIALIZED {_NUMBERED_TRADES},
    moves AS (
        SELECT {SESSION}, 0::BIGINT AS move_nb, event_tm, trade_pr, NULL::DOUBLE AS anchor_pr, nb, price
        FROM numbered WHERE nb = 1
        UNION ALL
        SELECT {SESSION}, m.move_nb + 1, t.event_tm, t.trade_pr, m.trade_pr, t.nb, t.price
        FROM moves m JOIN numbered t USING ({SESSION}) WHERE t.nb > m.nb AND 200 * abs(t.price - m.price) >= m.price
        QUALIFY row_number() OVER (PARTITION BY {SESSION} ORDER BY t.nb) = 1)
    SELECT * EXCLUDE (nb, price) FROM moves WHERE move_nb > 0"""

_TRENDS_SUBQUERY = f"""(
    SELECT *, sign(price * count(*) OVER span - sum(price) OVER span) AS trend
    FROM {_NUMBERED_TRADES} WINDOW span AS ({LAST_HALF_HOUR}))"""

BREADTH = f"""
    WITH trends AS MATERIALIZED {_TRENDS_SUBQUERY},
    marks AS (
        SELECT q.*, close_pr, trade_dt + INTERVAL 5 MINUTES * unnest(range(115, 193)) AS mark_tm
        FROM (SELECT DISTINCT {SESSION} FROM trends) q {prior_close("trends")}),
    standings AS (
        SELECT m.*, arg_max(trade_pr, nb) AS last_pr, arg_max(trend, nb) AS last_trend
        FROM marks m LEFT JOIN trends t ON {same_session("m", "t")} AND event_tm <= mark_tm AND close_pr IS NOT NULL
        GROUP BY ALL)
    SELECT trade_dt, exchange, mark_tm, count(last_pr) AS symbols, count(*) FILTER (last_pr > close_pr) AS advancing,
        count(*) FILTER (last_pr < close_pr) AS declining, count(*) FILTER (last_trend > 0) AS above_avg,
        median(last_pr / close_pr) AS median_ratio
    FROM standings GROUP BY ALL"""

ROUND_TRIPS = f"""
    WITH trends AS MATERIALIZED {_TRENDS_SUBQUERY},
    signals AS (
        SELECT *, (
            SELECT arg_max(trend, nb) FROM trends t WHERE {same_session("t", "q")} AND t.event_tm < q.event_tm
        ) AS trend, row_number() OVER (
            PARTITION BY {SESSION} ORDER BY {ascending("event_tm, event_seq_nb, bid_pr, ask_pr")}) AS quote_nb
        FROM {QUOTES} q WHERE bid_pr > 0 AND bid_pr <= ask_pr),
    holdings AS (
        SELECT *, coalesce(last_value(nullif(trend, 0) IGNORE NULLS) OVER quotes > 0, false)
            AND lead(quote_nb) OVER quotes IS NOT NULL AS held
        FROM signals WINDOW quotes AS (PARTITION BY {SESSION} ORDER BY quote_nb)),
    deals AS (
        SELECT * FROM holdings QUALIFY held <> lag(held, 1, false) OVER (PARTITION BY {SESSION} ORDER BY quote_nb)),
    trips AS (
        SELECT {SESSION}, event_tm AS buy_tm, ask_pr AS buy_pr,
            lead(event_tm) OVER quotes AS sell_tm, lead(bid_pr) OVER quotes AS sell_pr
        FROM deals WINDOW quotes AS (PARTITION BY {SESSION} ORDER BY quote_nb) QUALIFY held)
    SELECT {SESSION}, count(*) OVER so_far AS trip_nb, buy_tm, buy_pr, sell_tm, sell_pr,
        sum({price_units("sell_pr")} - {price_units("buy_pr")}) OVER so_far / 10000 AS total_profit
    FROM trips WINDOW so_far AS (PARTITION BY {SESSION} ORDER BY buy_tm)"""
