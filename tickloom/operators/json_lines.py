"""Strict JSON Lines parsing using only built-in Spark expressions.

Nearly every line has simple values and its keys in the documented order. As a fast path, a regex
validates such a line and converts it to CSV, which is faster than a JSON parser. Only the remaining
lines are parsed as JSON.
"""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.functions.text_values import with_pushdown_barrier
from tickloom.schema import COLUMN_TYPES, FIELDS_BY_RECORD_TYPE, RECORD_COLUMNS

# Maps each record column to its JSON key. Four keys differ from the column name.
JSON_KEYS = {name: name for name in RECORD_COLUMNS} | {
    "arrival_tm": "file_tm",
    "rec_type": "event_type",
    "trade_pr": "price",
    "trade_size": "size",
}

# Java's regex engine matches an explicit character list faster than ranges or a negated class.
_PLAIN_TEXT = f"[{string.ascii_letters}{string.digits} ./:_-]*+"
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"


def decode_json(lines: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Add ``_csv`` and ``_object``. Both are null unless ``value`` is exactly one standard JSON object.

    A trade or quote in the documented layout gets ``_csv``, the same record as a CSV line. Any other
    object gets ``_object``, a struct with the values of ``keys`` as strings.

    Spark's parser stops after the first value, so it would accept two concatenated records. Each
    line is therefore parsed between two sentinel objects containing its hash: both end up at the
    expected indices only if the line is a single complete value.
    """
    wrapped_sql = """concat('{"items":[{"_seal":"', _seal, '"},', value, ',{"_seal":"', _seal, '"}]}')"""
    fields_ddl = ", ".join(f"{key} string" for key in ("_seal", *keys))
    parse_sql = f"from_json({wrapped_sql}, 'items array<struct<{fields_ddl}>>, error string', {_STRICT_JSON_OPTIONS})"
    is_valid_sql = "_json.error IS NULL AND get(_json.items, 0)._seal = _seal AND get(_json.items, 2)._seal = _seal"
    return (
        lines.selectExpr(
            "*", f"{with_pushdown_barrier(_json_to_csv_sql())} AS _rewritten"
        )
        .selectExpr(
            "*", "if(_rewritten = value, string(xxhash64(value)), NULL) AS _seal"
        )
        .selectExpr("*", f"{with_pushdown_barrier(parse_sql)} AS _json")
        .selectExpr(
            "*",
            "nullif(_rewritten, value) AS _csv",
            f"if({is_valid_sql}, get(_json.items, 1), NULL) AS _object",
        )
        .drop("_rewritten", "_seal", "_json")
    )


def _json_to_csv_sql() -> str:
    """Build SQL that converts ``value`` to CSV if it has the documented layout, and otherwise leaves it unchanged."""
    unknown_key_pattern = f'"(?!(?:{"|".join(JSON_KEYS.values())})"){_PLAIN_TEXT}"'
    extra_fields_pattern = f'(?:, ?{unknown_key_pattern}: ?(?:"{_PLAIN_TEXT}"|{_PLAIN_NUMBER}|true|false|null)){{0,16}}'
    sql = "value"
    for rec_type, field_names in FIELDS_BY_RECORD_TYPE.items():
        fields_pattern = ", ?".join(
            f'"{JSON_KEYS[name]}": ?{_value_capture_pattern(name, rec_type)}'
            for name in field_names
        )
        replacement = ",".join(f"${group}" for group in range(1, len(field_names) + 1))
        sql = rf"regexp_replace({sql}, r'\A\{{{fields_pattern}{extra_fields_pattern}\}}\z', '{replacement}')"
    return sql


def _value_capture_pattern(name: str, rec_type: str) -> str:
    if COLUMN_TYPES[name] in ("int", "bigint", "double"):
        return f"(?:({_PLAIN_NUMBER})|null)"
    return f'"({rec_type if name == "rec_type" else _PLAIN_TEXT})"'
