"""DuckDB SQL equivalents of the ``quality`` queries."""

from tickloom.operators.coverage import NORMALIZED_CHARACTERS, VARIANT_CHARACTERS
from tickloom.queries.shared_sql import (
    ACCEPTED,
    NEWEST_FIRST,
    PRICED_TRADES,
    RECORD_KEY,
    RECORDS,
    SESSION,
    TICKS,
    TRADES,
    VALUE_COLUMNS,
    prior_close,
    same_session,
)

_VALUES_BY_VERSION = f"list(struct_pack({VALUE_COLUMNS}) ORDER BY {NEWEST_FIRST})"

ACCEPTED_SUMMARY = f"""
    SELECT format, partition, trade_dt, count(*) AS n, count(DISTINCT symbol) AS symbols,
        min(arrival_tm) AS first_arrival_tm, max(arrival_tm) AS last_arrival_tm
    FROM {ACCEPTED} GROUP BY ALL"""

FIRST_TRADES = f"""
    SELECT (row_number() OVER (ORDER BY event_tm, symbol, exchange, event_seq_nb, arrival_tm, trade_pr, trade_size))
        ::INT AS row_nb, {RECORD_KEY}, arrival_tm, trade_pr, trade_size
    FROM daily_trade WHERE trade_dt = DATE '2020-08-06' QUALIFY row_nb <= 20"""

VERSION_HISTORY = f"""
    SELECT {RECORD_KEY}, (row_number() OVER sent)::INT AS version_nb, arrival_tm AS valid_from,
        lead(arrival_tm) OVER sent AS valid_to, {VALUE_COLUMNS}
    FROM (
        SELECT * FROM {RECORDS} WHERE arrival_tm IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY}, arrival_tm ORDER BY {NEWEST_FIRST}) = 1)
    WINDOW sent AS (PARTITION BY {RECORD_KEY} ORDER BY arrival_tm)
    QUALIFY count(*) OVER (PARTITION BY {RECORD_KEY}) > 1"""

CORRECTION_TOTALS = f"""
    SELECT trade_dt, exchange, rec_type, sum(len(v))::BIGINT AS received, count(*) AS records,
        count(*) FILTER (v[1] IS DISTINCT FROM v[-1]) AS corrected,
        round(max(greatest(abs(v[1].trade_pr - v[-1].trade_pr), abs(v[1].bid_pr - v[-1].bid_pr),
            abs(v[1].ask_pr - v[-1].ask_pr))), 4) AS max_price_change
    FROM (SELECT {RECORD_KEY}, {_VALUES_BY_VERSION} AS v FROM {RECORDS} GROUP BY ALL) GROUP BY ALL"""

FORMAT_MISMATCHES = f"""
    SELECT {RECORD_KEY}, CASE WHEN in_json IS NULL THEN 'csv_only' WHEN in_csv IS NULL THEN 'json_only'
        WHEN in_csv[1] IS DISTINCT FROM in_json[1] THEN 'differs' END AS status, csv_arrival_tm, json_arrival_tm
    FROM (
        SELECT {RECORD_KEY},
            {_VALUES_BY_VERSION} FILTER (format = 'csv') AS in_csv,
            {_VALUES_BY_VERSION} FILTER (format = 'json') AS in_json,
            max(arrival_tm) FILTER (format = 'csv') AS csv_arrival_tm,
            max(arrival_tm) FILTER (format = 'json') AS json_arrival_tm
        FROM {RECORDS} SEMI JOIN (
            SELECT trade_dt, exchange FROM {RECORDS} GROUP BY ALL HAVING count(DISTINCT format) = 2
        ) USING (trade_dt, exchange) GROUP BY ALL)
    WHERE status IS NOT NULL"""

ARRIVAL_DELAYS = f"""
    SELECT exchange, rec_type, count(*) AS records,
        list(delay ORDER BY delay)[(50 * records + 99) // 100] AS p50_us,
        list(delay ORDER BY delay)[(99 * records + 99) // 100] AS p99_us,
        max(delay) AS max_us, count(*) FILTER (arrived > trade_dt + INTERVAL 17 HOURS) AS after_cutoff
    FROM (
        SELECT {RECORD_KEY}, min(arrival_tm) AS arrived, epoch_us(arrived) - epoch_us(event_tm) AS delay
        FROM {RECORDS} WHERE trade_dt IS NOT NULL AND exchange IS NOT NULL GROUP BY {RECORD_KEY})
    WHERE delay IS NOT NULL GROUP BY exchange, rec_type"""

SEQUENCE_GAPS = f"""
    SELECT trade_dt, rec_type, symbol, exchange, (previous + 1)::BIGINT AS gap_start, event_seq_nb - 1 AS gap_end,
        (event_seq_nb - previous - 1)::BIGINT AS missing
    FROM (
        SELECT *, lag(event_seq_nb::HUGEINT) OVER (PARTITION BY {SESSION}, rec_type ORDER BY event_seq_nb) AS previous
        FROM {TICKS} WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL)
    WHERE event_seq_nb - previous > 1"""

QUALITY_ISSUES = f"""
    SELECT rec_type, trade_dt, count(*) AS n, count(*) FILTER (copy_nb > 1) AS surplus_rows,
        count(*) FILTER (copy_nb = 1 AND variants > 1) AS conflicting_keys,
        count(*) FILTER (trade_dt IS NULL OR symbol IS NULL OR exchange IS NULL OR event_tm IS NULL
            OR event_seq_nb IS NULL) AS null_key,
        count(*) FILTER (list_count([{VALUE_COLUMNS}]) < if(rec_type = 'T', 2, 4)) AS null_value,
        count(*) FILTER (least({VALUE_COLUMNS}) <= 0) AS not_positive, count(*) FILTER (bid_pr > ask_pr) AS crossed,
        count(*) FILTER (event_tm::DATE <> trade_dt) AS off_day,
        count(*) FILTER (arrival_tm < event_tm) AS arrived_early
    FROM (
        SELECT *, row_number() OVER record AS copy_nb, count(DISTINCT row({VALUE_COLUMNS})) OVER record AS variants
        FROM {TICKS} WINDOW record AS (PARTITION BY {RECORD_KEY}))
    GROUP BY ALL"""

PRICE_SPIKES = f"""
    SELECT {SESSION}, event_tm, event_seq_nb, trade_pr,
        count(*) OVER span AS prior_trades, avg(trade_pr) OVER span AS prior_avg_pr
    FROM {PRICED_TRADES}
    WINDOW span AS (PARTITION BY {SESSION} ORDER BY event_tm
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY 20 * abs(price * prior_trades - sum(price) OVER span) > sum(price) OVER span"""

CLIPPED_RANGES = f"""
    WITH RECURSIVE clipped AS (
        SELECT {SESSION}, 0 AS rounds, list(price) AS prices FROM {PRICED_TRADES} GROUP BY ALL
        UNION ALL
        SELECT {SESSION}, rounds + 1, kept FROM (
            SELECT *,
                [p FOR p IN prices IF (n * p - total) * (n * p - total) <= 9 * (n * squares - total * total)] AS kept
            FROM (
                SELECT *, len(prices) AS n, list_sum(prices) AS total, list_sum([p * p FOR p IN prices]) AS squares
                FROM clipped))
        WHERE len(kept) < n)
    SELECT {SESSION}, rounds, len(prices) AS kept, max(len(prices)) OVER (PARTITION BY {SESSION}) - kept AS removed,
        list_avg(prices) / 10000 AS mean_pr, list_min(prices) / 10000 AS low_pr, list_max(prices) / 10000 AS high_pr
    FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY {SESSION})"""

FEED_OUTAGES = f"""
    WITH regular AS (
        SELECT *, trade_dt + INTERVAL 570 MINUTES AS opening, trade_dt + INTERVAL 16 HOURS AS closing FROM {TICKS}
        WHERE exchange IS NOT NULL AND event_tm BETWEEN opening AND closing),
    exchanges AS (SELECT exchange, count(*) AS exchange_ticks FROM regular GROUP BY exchange),
    heard AS (
        SELECT trade_dt, exchange, event_tm AS silent_to FROM regular
        UNION
        SELECT trade_dt, exchange, unnest([opening, closing])
        FROM (SELECT DISTINCT trade_dt, opening, closing FROM regular), exchanges)
    SELECT trade_dt, exchange, lag(silent_to) OVER (PARTITION BY trade_dt, exchange ORDER BY silent_to) AS silent_from,
        silent_to, epoch_us(silent_to) - epoch_us(silent_from) AS silent_us, exchange_ticks
    FROM heard JOIN exchanges USING (exchange) QUALIFY silent_us > 5 * 60 * 1000000"""

SYMBOL_GAPS = f"""
    WITH seen AS (SELECT DISTINCT trade_dt, symbol FROM {TICKS} WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL),
    missed AS (
        SELECT symbol, seen_on,
            unnest([d FOR d IN (SELECT list(DISTINCT trade_dt) FROM seen) IF d NOT IN seen_on]) AS day
        FROM (SELECT symbol, list(trade_dt) AS seen_on FROM seen GROUP BY symbol))
    SELECT symbol, CASE earlier WHEN 0 THEN 'before_first_day' WHEN len(seen_on) THEN 'since_last_day'
        ELSE 'interruption' END AS kind, min(day) AS first_dt, max(day) AS last_dt, count(*)::INT AS days
    FROM (SELECT *, len([d FOR d IN seen_on IF d < day]) AS earlier FROM missed) GROUP BY symbol, seen_on, earlier"""

SYMBOL_VARIANTS = f"""
    SELECT *, first_value(symbol) OVER (
        PARTITION BY trim(translate(symbol, '{VARIANT_CHARACTERS}', $plain${NORMALIZED_CHARACTERS}$plain$), ' ')
        ORDER BY ticks DESC, symbol) AS usual_symbol
    FROM (SELECT symbol, count(*) AS ticks FROM {TICKS} GROUP BY symbol) QUALIFY symbol <> usual_symbol"""

INDICATOR_GAPS = f"""
    SELECT trade_dt, exchange, count(*) AS quotes, count(*) - count(traded_at) AS without_trade,
        count(*) FILTER (traded_at < event_tm - INTERVAL 30 MINUTES) AS stale_trade,
        count(*) - count(close_pr) AS without_close
    FROM (
        SELECT *, (SELECT max(t.event_tm) FROM {TRADES} t
                   WHERE {same_session("t", "q")} AND t.event_tm <= q.event_tm AND t.trade_pr IS NOT NULL) AS traded_at
        FROM daily_quote q {prior_close(TRADES)})
    GROUP BY trade_dt, exchange"""
