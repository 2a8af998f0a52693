"""DuckDB SQL equivalents of the ``landing`` queries."""

from tickloom.queries.shared_sql import NEWEST_FIRST, RECORD_KEY, VALUE_COLUMNS

_HEAD = "trade_dt, arrival_tm, rec_type, symbol, event_tm, event_seq_nb, exchange"
_HEAD_KEYS = "['trade_dt', 'file_tm', 'event_type', 'symbol', 'event_tm', 'event_seq_nb', 'exchange']"
_TRADE_KEYS = "['price', 'size']"
_QUOTE_KEYS = "['bid_pr', 'bid_size', 'ask_pr', 'ask_size']"
_DELIVERY_COLUMNS = """split_part(source_file, '/', 2) AS format, split_part(source_file, '/', 3)::DATE AS delivery_dt,
    split_part(source_file, '/', 4) AS exchange"""

_DATE_PATTERN = r"(000[1-9]|00[1-9]\d|0[1-9]\d\d|[1-9]\d\d\d)-\d\d-\d\d"
_TYPE_PATTERNS = {
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN + r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    "BIGINT": r"-?\d+",
    "INTEGER": r"-?\d+",
    "DOUBLE": r"-?\d+(\.\d+)?([eE][-+]?\d+)?",
}


def _read(position: int, sql_type: str) -> str:
    cast_expr = f"try_cast(trim(f[{position}]) AS {sql_type})"
    finite_check = f"AND isfinite({cast_expr})" if sql_type == "DOUBLE" else ""
    return f"CASE WHEN regexp_full_match(f[{position}], ' *{_TYPE_PATTERNS[sql_type]} *') {finite_check} THEN {cast_expr} END"


# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them outside string literals.
_JSON_OBJECT = r"""CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN value END"""

# ``f`` holds a line's raw field values in the order of the 13 record columns.
_CSV_TEXTS = """
    SELECT 'csv' AS format, source_file, value,
        CASE WHEN len(s) < 3 THEN 'bad_arity' WHEN s[3] NOT IN ('T', 'Q') THEN 'unknown_type'
             WHEN len(s) < if(s[3] = 'T', 9, 11) THEN 'bad_arity' END AS fault,
        if(s[3] = 'T', s[1:9], s[1:7] || ['', ''] || s[8:11]) AS f
    FROM (SELECT *, string_split(value, ',') AS s FROM landing_csv)"""

_JSON_TEXTS = f"""
    SELECT 'json', source_file, value,
        CASE WHEN doc IS NULL THEN 'bad_json' WHEN coalesce(s[3], '') NOT IN ('T', 'Q') THEN 'unknown_type'
             WHEN NOT list_has_all(keys, if(s[3] = 'T', {_TRADE_KEYS}, {_QUOTE_KEYS})) THEN 'missing_key' END,
        if(s[3] = 'T', s[1:9], s[1:7] || ['', ''] || s[10:13])
    FROM (
        SELECT *, [texts[list_position(keys, k)] FOR k IN {_HEAD_KEYS} || {_TRADE_KEYS} || {_QUOTE_KEYS}] AS s
        FROM (
            SELECT *, list_reverse(json_keys(doc)) AS keys, list_reverse(json_extract_string(doc, '$.*')) AS texts
            FROM (SELECT *, {_JSON_OBJECT} AS doc FROM landing_json)))"""

PARSED_LINES = f"""(
    WITH typed AS (
        SELECT *, {_read(1, "DATE")} AS trade_dt, {_read(2, "TIMESTAMP")} AS arrival_tm, f[3] AS rec_type,
            f[4] AS symbol, {_read(5, "TIMESTAMP")} AS event_tm, {_read(6, "BIGINT")} AS event_seq_nb,
            f[7] AS exchange, {_read(8, "DOUBLE")} AS trade_pr, {_read(9, "INTEGER")} AS trade_size,
            {_read(10, "DOUBLE")} AS bid_pr, {_read(11, "INTEGER")} AS bid_size,
            {_read(12, "DOUBLE")} AS ask_pr, {_read(13, "INTEGER")} AS ask_size
        FROM ({_CSV_TEXTS} UNION ALL {_JSON_TEXTS})),
    judged AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault
            WHEN len([x FOR x IN f[1:7] IF x <> '']) < 7 THEN 'missing_key'
            WHEN len([x FOR x IN f IF x <> ''])
                > list_count([{f"{_HEAD}, {VALUE_COLUMNS}".replace(",", "::VARCHAR,")}::VARCHAR]) THEN 'bad_cast'
            END AS reject_reason
        FROM typed)
    SELECT {_HEAD}, {VALUE_COLUMNS}, rec_type AS partition, NULL AS raw, reject_reason, format, source_file
    FROM judged WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT 'B' AS partition, value AS raw, reject_reason, format, source_file
    FROM judged WHERE reject_reason IS NOT NULL)"""

WELL_FORMED_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE reject_reason IS NULL)"

TYPED_CSV_LINES = (
    f"SELECT * EXCLUDE (format, source_file) FROM {PARSED_LINES} WHERE format = 'csv'"
)

TYPED_JSON_LINES = (
    f"SELECT * EXCLUDE (format, source_file) FROM {PARSED_LINES} WHERE format = 'json'"
)

FILE_LEDGER = f"""
    SELECT format, source_file,
        if(split_part(source_file, '/', 3) = min(split_part(source_file, '/', 3)) OVER (), 1, 2) AS run_nb,
        count(*) AS lines, count(*) FILTER (partition = 'T') AS trades,
        count(*) FILTER (partition = 'Q') AS quotes, count(*) FILTER (partition = 'B') AS rejected
    FROM {PARSED_LINES} GROUP BY format, source_file"""

SELECTED_LINES = f"""
    SELECT {_DELIVERY_COLUMNS}, source_file, value FROM (SELECT * FROM landing_csv UNION ALL SELECT * FROM landing_json)
    WHERE delivery_dt BETWEEN DATE '2020-08-13' AND DATE '2020-08-16' AND exchange IN ('EASTX', 'SOUTHX')"""

REJECTS_BY_DELIVERY = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY format, delivery_dt, exchange) AS share
    FROM (SELECT {_DELIVERY_COLUMNS}, reject_reason, count(*) AS n FROM {PARSED_LINES} GROUP BY 1, 2, 3, 4)
    QUALIFY reject_reason IS NOT NULL"""

LINE_OUTCOMES = f"""
    SELECT source_file, count(*) AS lines, count(reject_reason) AS rejected,
        count(rec_type) FILTER (place > 1) AS superseded, count(rec_type) FILTER (place = 1) AS loaded
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY {NEWEST_FIRST}, source_file) AS place
        FROM {PARSED_LINES})
    GROUP BY source_file"""

JSON_KEYS_BY_EXCHANGE = f"""
    SELECT exchange, json_key, count(*) AS lines, min(delivery_dt) AS first_dt, max(delivery_dt) AS last_dt,
        list_contains({_HEAD_KEYS} || {_TRADE_KEYS} || {_QUOTE_KEYS}, json_key) AS known
    FROM (SELECT {_DELIVERY_COLUMNS}, unnest(list_distinct(json_keys({_JSON_OBJECT}))) AS json_key FROM landing_json)
    GROUP BY exchange, json_key"""

DUPLICATE_FILES = """
    SELECT source_file, min(source_file) OVER (PARTITION BY content) AS same_as, len(content) AS lines
    FROM (
        SELECT source_file, list(value ORDER BY value) AS content
        FROM (SELECT * FROM landing_csv UNION ALL SELECT * FROM landing_json) GROUP BY source_file)
    QUALIFY source_file <> same_as"""
