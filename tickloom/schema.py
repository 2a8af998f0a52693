"""Column names, types and keys of trades and quotes."""

from collections.abc import Iterable

TRADE, QUOTE, REJECTED = "T", "Q", "B"
RECORD_TYPES = (TRADE, QUOTE)
FORMATS = ("csv", "json")

HEADER_COLUMNS = (
    "trade_dt",
    "arrival_tm",
    "rec_type",
    "symbol",
    "event_tm",
    "event_seq_nb",
    "exchange",
)
TRADE_VALUE_COLUMNS = ("trade_pr", "trade_size")
QUOTE_VALUE_COLUMNS = ("bid_pr", "bid_size", "ask_pr", "ask_size")
VALUE_COLUMNS = (*TRADE_VALUE_COLUMNS, *QUOTE_VALUE_COLUMNS)
VALUE_COLUMNS_BY_RECORD_TYPE = {TRADE: TRADE_VALUE_COLUMNS, QUOTE: QUOTE_VALUE_COLUMNS}
PRICE_COLUMNS = ("trade_pr", "bid_pr", "ask_pr")
RECORD_COLUMNS = (*HEADER_COLUMNS, *VALUE_COLUMNS)
# Fields of a raw input line, in CSV column order.
FIELDS_BY_RECORD_TYPE = {
    rec_type: (*HEADER_COLUMNS, *values)
    for rec_type, values in VALUE_COLUMNS_BY_RECORD_TYPE.items()
}

# Rows that share the record key are versions of the same record.
RECORD_KEY = ("trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb")
# A listing is a stock on one exchange; a session is one trading day of a listing.
LISTING_KEY = ("symbol", "exchange")
SESSION_KEY = ("trade_dt", *LISTING_KEY)
SYMBOL_DAY_KEY = ("trade_dt", "symbol")
TICK_KEY = (*SESSION_KEY, "event_tm", "event_seq_nb")

# Sort order of ticks within a session, nulls first. Prices break ties to keep the order deterministic.
TRADE_ORDER = ("event_tm", "event_seq_nb", "trade_pr")
QUOTE_ORDER = ("event_tm", "event_seq_nb", "bid_pr", "ask_pr")

ACCEPTED_COLUMNS = (*RECORD_COLUMNS, "partition", "raw", "reject_reason")
LOADED_COLUMNS = (*RECORD_KEY, "arrival_tm", *VALUE_COLUMNS)
TRADE_COLUMNS = (*RECORD_KEY, "arrival_tm", *TRADE_VALUE_COLUMNS, "date")
QUOTE_COLUMNS = (*RECORD_KEY, "arrival_tm", *QUOTE_VALUE_COLUMNS, "date")
ANALYTICAL_COLUMNS = (
    *RECORD_KEY,
    "close_pr",
    *QUOTE_VALUE_COLUMNS,
    "last_trade_pr",
    "last_mov_avg_pr",
    "bid_pr_mv",
    "ask_pr_mv",
    "partition_date",
)
ACTION_COLUMNS = ("symbol", "effective_dt", "action_type", "price_factor")

_DERIVED_PRICE_COLUMNS = (
    "close_pr",
    "mov_avg_pr",
    "last_trade_pr",
    "last_mov_avg_pr",
    "bid_pr_mv",
    "ask_pr_mv",
)
_COLUMNS_BY_TYPE = {
    "date": ("trade_dt", "date", "partition_date", "effective_dt"),
    "timestamp_ntz": ("arrival_tm", "event_tm"),
    "bigint": ("event_seq_nb", "tied_rows"),
    "int": ("trade_size", "bid_size", "ask_size"),
    "double": (*PRICE_COLUMNS, *_DERIVED_PRICE_COLUMNS, "price_factor"),
    "string": (
        "rec_type",
        "symbol",
        "exchange",
        "partition",
        "raw",
        "reject_reason",
        "source_file",
        "value",
        "format",
        "batch",
        "action",
        "action_type",
    ),
}
COLUMN_TYPES = {
    name: data_type for data_type, names in _COLUMNS_BY_TYPE.items() for name in names
}


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build the DDL schema string for ``columns`` so that readers can skip schema inference."""
    return ", ".join(f"`{name}` {COLUMN_TYPES[name]}" for name in columns)
