"""DuckDB SQL equivalents of the ``loading`` queries."""

from tickloom.queries.landing_sql import WELL_FORMED_LINES
from tickloom.queries.shared_sql import (
    LAST_HALF_HOUR,
    LOADED_COLUMNS,
    NEWEST_FIRST,
    RECORD_KEY,
    RECORDS,
    SESSION,
    TICKS,
    analytical_rows,
    latest_versions,
    mean_price,
    filter_by_type,
    same_session,
)

LATEST_RECORDS = f"SELECT *, trade_dt AS date FROM {latest_versions(RECORDS)}"

LATEST_RECORDS_WITH_TIES = f"""
    SELECT {LOADED_COLUMNS}, count(*) OVER (PARTITION BY {RECORD_KEY}, arrival_tm) AS tied_rows FROM {RECORDS}
    QUALIFY rank() OVER (PARTITION BY {RECORD_KEY} ORDER BY arrival_tm DESC NULLS LAST) = 1"""

RECORDS_AT_CUTOFF = f"""
    SELECT {LOADED_COLUMNS}, bool_or(late) OVER (PARTITION BY {RECORD_KEY}) AS superseded
    FROM (SELECT *, arrival_tm > trade_dt + INTERVAL 17 HOURS AS late FROM {RECORDS}) WHERE late IS NOT NULL
    QUALIFY NOT late AND row_number() OVER (PARTITION BY {RECORD_KEY}, late ORDER BY {NEWEST_FIRST}) = 1"""

MERGED_RECORDS = f"""
    WITH stored AS (SELECT row({RECORD_KEY}) AS key, row({LOADED_COLUMNS}) AS version FROM {latest_versions(TICKS)})
    SELECT {LOADED_COLUMNS}, CASE WHEN key IS NULL THEN 'inserted'
        WHEN version IS DISTINCT FROM row({LOADED_COLUMNS}) THEN 'updated' ELSE 'unchanged' END AS action
    FROM {latest_versions(f"({TICKS} UNION ALL BY NAME {RECORDS})")}
    LEFT JOIN stored ON key IS NOT DISTINCT FROM row({RECORD_KEY})"""

TRADES_AFTER_RELOAD = f"""
    SELECT {RECORD_KEY}, arrival_tm, trade_pr, trade_size
    FROM {latest_versions(f"({TICKS} UNION ALL BY NAME {RECORDS})")}
    WHERE rec_type = 'T' AND trade_dt = DATE '2020-08-05'
    UNION ALL
    SELECT * EXCLUDE (date) FROM daily_trade WHERE trade_dt IS DISTINCT FROM DATE '2020-08-05'"""

QUOTE_CONTROL_TOTALS = """
    SELECT trade_dt, count(*) AS quotes, count(DISTINCT symbol) AS symbols, sum(bid_size)::BIGINT AS bid_shares,
        sum(ask_size)::BIGINT AS ask_shares, min(event_tm) AS first_event_tm, max(event_tm) AS last_event_tm
    FROM daily_quote GROUP BY trade_dt"""

AFFECTED_DAYS = f"""
    WITH days AS (SELECT DISTINCT trade_dt FROM {TICKS} WHERE trade_dt IS NOT NULL),
    late AS (SELECT * FROM {RECORDS} WHERE trade_dt IN (SELECT * FROM days)),
    new_close AS (
        SELECT q.trade_dt
        FROM (SELECT DISTINCT trade_dt, symbol, exchange FROM daily_quote) q JOIN late l USING (symbol, exchange)
        WHERE l.rec_type = 'T' AND q.trade_dt - l.trade_dt BETWEEN 1 AND 7 AND NOT EXISTS (
            SELECT * FROM daily_trade t WHERE t.symbol = q.symbol AND t.exchange = q.exchange
            AND t.trade_dt > l.trade_dt AND t.trade_dt < q.trade_dt))
    SELECT * FROM (
        SELECT trade_dt, count(*) FILTER (rec_type = 'T') AS late_trades,
            count(*) FILTER (rec_type = 'Q') AS late_quotes, trade_dt IN (SELECT * FROM new_close) AS close_affected
        FROM days LEFT JOIN late USING (trade_dt) GROUP BY trade_dt)
    WHERE late_trades + late_quotes > 0 OR close_affected"""

ANALYTICS_OF_LANDED_LINES = f"""
    WITH loaded AS MATERIALIZED {latest_versions(WELL_FORMED_LINES)}
    SELECT * FROM {analytical_rows(filter_by_type("loaded", "Q"), filter_by_type("loaded", "T"))}"""

PUBLISHED_BY_RUN = f"""
    WITH runs AS (
        SELECT DISTINCT split_part(source_file, '/', 3)::DATE AS run_dt
        FROM (SELECT source_file FROM landing_csv UNION SELECT source_file FROM landing_json)),
    known AS MATERIALIZED (
        SELECT run_dt, {SESSION}, event_tm, event_seq_nb, trade_pr
        FROM runs JOIN {WELL_FORMED_LINES} ON split_part(source_file, '/', 3)::DATE <= run_dt WHERE rec_type = 'T'
        QUALIFY row_number() OVER (PARTITION BY run_dt, {RECORD_KEY} ORDER BY {NEWEST_FIRST}) = 1)
    SELECT run_dt, 'moving_avg' AS published, * EXCLUDE (run_dt), {mean_price(LAST_HALF_HOUR)} AS mov_avg_pr
    FROM known WHERE trade_dt = run_dt
    UNION ALL
    SELECT run_dt, 'prior_close', * EXCLUDE (run_dt), NULL FROM known WHERE run_dt - trade_dt BETWEEN 1 AND 7
    QUALIFY row_number() OVER (
        PARTITION BY run_dt, symbol, exchange ORDER BY trade_dt DESC, event_tm DESC, event_seq_nb DESC) = 1"""

CONTROL_TOTALS = f"""
    WITH loaded AS MATERIALIZED
        {latest_versions(f"({TICKS} UNION ALL BY NAME {RECORDS} UNION ALL BY NAME {WELL_FORMED_LINES})")}
    SELECT trade_dt, count(*) FILTER (rec_type = 'T') AS trades, count(*) FILTER (rec_type = 'Q') AS quotes,
        coalesce(sum(trade_size), 0)::BIGINT AS shares, quotes AS analytical_rows,
        count(*) FILTER (rec_type = 'Q' AND follows_trade) AS quotes_with_trade
    FROM (
        SELECT *, EXISTS (
            SELECT * FROM loaded t
            WHERE {same_session("t", "q")} AND t.event_tm <= q.event_tm AND t.trade_pr IS NOT NULL
        ) AS follows_trade FROM loaded q)
    WHERE trade_dt IS NOT NULL GROUP BY trade_dt"""
