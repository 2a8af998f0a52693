"""DuckDB SQL fragments shared across queries."""

RECORD_KEY = "trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb"
SESSION = "trade_dt, symbol, exchange"
VALUE_COLUMNS = "trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size"
LOADED_COLUMNS = f"{RECORD_KEY}, arrival_tm, {VALUE_COLUMNS}"
HAS_SESSION_AND_TIME = "trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL"


def ascending(columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first."""
    return ", ".join(f"{name} ASC NULLS FIRST" for name in columns.split(", "))


def descending(columns: str) -> str:
    """Build a descending ORDER BY list with nulls last, the exact reverse of ``ascending``."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def price_units(price: str) -> str:
    """Build an expression that converts a price to a fixed-point integer in units of 0.0001."""
    return f"round({price} * 10000)::HUGEINT"


def mean_price(window: str = "") -> str:
    """Build an average of ``trade_pr`` over a group or ``window``. Integer sums avoid floating-point cancellation."""
    over_clause = f" OVER ({window})" if window else ""
    return f"sum({price_units('trade_pr')}){over_clause} / (10000 * count(trade_pr){over_clause})"


def same_session(left_alias: str, right_alias: str) -> str:
    """Build a join condition matching two table aliases on the session key."""
    return " AND ".join(
        f"{left_alias}.{name} = {right_alias}.{name}" for name in SESSION.split(", ")
    )


TRADES = f"(SELECT * FROM daily_trade WHERE {HAS_SESSION_AND_TIME})"
PRICED_TRADES = (
    f"(SELECT *, {price_units('trade_pr')} AS price FROM {TRADES} WHERE trade_pr > 0)"
)
SIZED_TRADES = f"(SELECT * FROM {PRICED_TRADES} WHERE trade_size > 0)"
QUOTES = f"(SELECT * FROM daily_quote WHERE {HAS_SESSION_AND_TIME})"
TICKS = "(SELECT * FROM daily_trade UNION ALL BY NAME SELECT * FROM daily_quote)"
ACCEPTED = "(SELECT 'csv' AS format, * FROM accepted_csv UNION ALL SELECT 'json', * FROM accepted_json)"
RECORDS = f"(SELECT * FROM {ACCEPTED} WHERE rec_type IN ('T', 'Q'))"
LAST_HALF_HOUR = (
    f"PARTITION BY {SESSION} ORDER BY event_tm RANGE INTERVAL 30 MINUTES PRECEDING"
)
NEWEST_FIRST = descending(f"arrival_tm, {VALUE_COLUMNS}")


def latest_versions(records: str) -> str:
    """Build a subquery that deduplicates ``records``, keeping the latest version per key."""
    return f"""(
        SELECT {LOADED_COLUMNS} FROM {records}
        QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY {NEWEST_FIRST}) = 1)"""


def prior_close(trades: str, days: int = 7) -> str:
    """Build a lateral join, aliased ``c``, that looks up the last trade in the ``days`` days before row ``q``."""
    return f"""LEFT JOIN LATERAL (
        SELECT trade_dt AS close_dt, event_tm AS close_tm, trade_pr AS close_pr FROM {trades} t
        WHERE t.symbol = q.symbol AND t.exchange = q.exchange AND q.trade_dt - t.trade_dt BETWEEN 1 AND {days}
        ORDER BY {descending("t.trade_dt, t.event_tm, t.event_seq_nb, t.trade_pr")} LIMIT 1) c ON true"""


def analytical_rows(quotes: str, trades: str) -> str:
    """Build a query that computes the analytical row for each quote using correlated subqueries."""
    return f"""(
        WITH averaged AS MATERIALIZED (
            SELECT *, {mean_price(LAST_HALF_HOUR)} AS mov_avg_pr FROM {trades} WHERE {HAS_SESSION_AND_TIME})
        SELECT {RECORD_KEY}, coalesce(c.close_pr, 0) AS close_pr, bid_pr, bid_size, ask_pr, ask_size,
            (SELECT t.trade_pr FROM averaged t
             WHERE {same_session("t", "q")} AND t.event_tm <= q.event_tm AND t.trade_pr IS NOT NULL
             ORDER BY {descending("t.event_tm, t.event_seq_nb, t.trade_pr")} LIMIT 1) AS last_trade_pr,
            (SELECT arg_max(t.mov_avg_pr, t.event_tm) FROM averaged t
             WHERE {same_session("t", "q")} AND t.event_tm <= q.event_tm) AS last_mov_avg_pr,
            bid_pr - coalesce(c.close_pr, 0) AS bid_pr_mv, ask_pr - coalesce(c.close_pr, 0) AS ask_pr_mv,
            trade_dt AS partition_date
        FROM {quotes} q {prior_close("averaged")})"""


def filter_by_type(records: str, rec_type: str) -> str:
    """Build a subquery that filters ``records`` by record type (trade or quote)."""
    return f"(SELECT * FROM {records} WHERE rec_type = '{rec_type}')"
