"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from tickloom.queries.analytical_sql import ANALYTICS_OF_RUN_DAY
from tickloom.queries.landing_sql import PARSED_LINES
from tickloom.queries.shared_sql import (
    HAS_SESSION_AND_TIME,
    QUOTES,
    RECORD_KEY,
    RECORDS,
    SESSION,
    TRADES,
    VALUE_COLUMNS,
    descending,
    latest_versions,
    mean_price,
    prior_close,
    price_units,
)
from tickloom.queries.trading_sql import BAR_AGGREGATES

INGESTED_LINES = (
    f"SELECT format, * EXCLUDE (format, reject_reason, source_file) FROM {PARSED_LINES}"
)

UPSERTED_RECORDS = f"SELECT * FROM {latest_versions(RECORDS)}"

DISTINCT_VERSIONS = f"SELECT DISTINCT {RECORD_KEY}, {VALUE_COLUMNS} FROM {RECORDS}"

MINUTE_BARS = f"""
    SELECT {SESSION}, date_trunc('minute', event_tm) AS bar_start, {BAR_AGGREGATES} FROM {latest_versions(RECORDS)}
    WHERE {HAS_SESSION_AND_TIME} AND trade_pr > 0 AND trade_size > 0 GROUP BY ALL"""

WINDOW_AVERAGES = f"""
    SELECT {SESSION}, time_bucket(INTERVAL 5 MINUTES, event_tm) + to_minutes(5 * range) AS window_end,
        count(*) AS trades, {mean_price()} AS mov_avg_pr
    FROM {TRADES}, range(1, 7) WHERE trade_pr IS NOT NULL GROUP BY ALL"""

TRADING_BURSTS = f"""
    SELECT {SESSION}, min(event_tm) AS first_tm, max(event_tm) AS last_tm, count(*) AS trades,
        coalesce(sum(trade_size) FILTER (trade_size > 0), 0)::BIGINT AS volume
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTES) OVER (PARTITION BY {SESSION} ORDER BY event_tm) AS burst
        FROM (
            SELECT *, event_tm - lag(event_tm) OVER (PARTITION BY {SESSION} ORDER BY event_tm) AS pause FROM {TRADES}))
    GROUP BY {SESSION}, burst"""

TICKER_BOARD = f"""
    SELECT * FROM (
        SELECT DISTINCT ON (symbol, exchange) symbol, exchange, event_tm AS last_trade_tm, trade_pr AS last_trade_pr
        FROM {TRADES} WHERE trade_pr IS NOT NULL ORDER BY {descending("trade_dt, event_tm, event_seq_nb, trade_pr")})
    FULL JOIN (
        SELECT DISTINCT ON (symbol, exchange) symbol, exchange, event_tm AS quote_tm, bid_pr, ask_pr
        FROM {QUOTES} ORDER BY {descending("trade_dt, event_tm, event_seq_nb, bid_pr, ask_pr")})
    USING (symbol, exchange)"""

MOVEMENT_ALERTS = f"""
    SELECT {SESSION}, direction, close_pr, count(*) AS quotes, min(event_tm) AS first_tm, max(event_tm) AS last_tm
    FROM {QUOTES} q {prior_close(TRADES)}, (VALUES ('up'), ('down')) AS d(direction)
    WHERE close_pr > 0 AND if(direction = 'up', 100 * {price_units("bid_pr")} > 105 * {price_units("close_pr")},
        ask_pr > 0 AND 100 * {price_units("ask_pr")} < 95 * {price_units("close_pr")})
    GROUP BY ALL"""

ANALYTICS_OF_STREAMED_QUOTES = f"{ANALYTICS_OF_RUN_DAY} AND {HAS_SESSION_AND_TIME}"
