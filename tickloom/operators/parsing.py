"""Parse raw CSV and JSON lines into typed records using only built-in expressions.

Each parser first produces ``_fields``, the line's string values in CSV order, and ``_fault``, the
reject reason for a structurally invalid line. Both formats then share the same three steps:
canonicalize, cast and route.

Malformed lines never fail the job and are never dropped: they get ``partition`` B, their original
text in ``raw`` and a ``reject_reason``. Other input columns, such as ``source_file``, are passed
through. The operators support both batch and streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickloom.functions.text_values import with_pushdown_barrier, parse_value_sql
from tickloom.operators.json_lines import JSON_KEYS, decode_json
from tickloom.schema import (
    COLUMN_TYPES,
    FIELDS_BY_RECORD_TYPE,
    HEADER_COLUMNS,
    RECORD_COLUMNS,
    REJECTED,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)

_TYPE_FIELD = f"get(_fields, {HEADER_COLUMNS.index('rec_type')})"


def parse_csv_ticks(lines: DataFrame) -> DataFrame:
    """Parse the CSV lines in ``value`` into typed records. Quoting is not supported and extra fields are ignored."""
    arity_checks = {
        rec_type: f"if(size(_fields) < {len(names)}, 'bad_arity', NULL)"
        for rec_type, names in FIELDS_BY_RECORD_TYPE.items()
    }
    fault_sql = _case_by_type_sql(
        _TYPE_FIELD,
        arity_checks,
        otherwise=f"if({_TYPE_FIELD} IS NULL, 'bad_arity', 'unknown_type')",
    )
    fields_sql = with_pushdown_barrier("split(value, ',')")
    fields_df = lines.selectExpr("*", f"{fields_sql} AS _fields").selectExpr(
        "*", f"{fault_sql} AS _fault"
    )
    return _route_records(
        _cast_ticks(_canonicalize(fields_df)), kept=lines.drop("value").columns
    )


def parse_json_ticks(lines: DataFrame) -> DataFrame:
    """Parse the JSON lines in ``value`` into typed records, ignoring key order, unknown keys and quotes around numbers."""
    field_exprs = {name: f"_object.{key}" for name, key in JSON_KEYS.items()}

    def is_key_missing_sql(name: str) -> str:
        # A null value is valid but a missing key is not. Only lines with a null are rescanned to tell them apart.
        return f"({field_exprs[name]} IS NULL AND NOT array_contains(json_object_keys(value), '{JSON_KEYS[name]}'))"

    missing_key_checks = {
        rec_type: f"if({' OR '.join(map(is_key_missing_sql, value_columns))}, 'missing_key', NULL)"
        for rec_type, value_columns in VALUE_COLUMNS_BY_RECORD_TYPE.items()
    }
    default_fault_sql = "CASE WHEN _object IS NOT NULL THEN 'unknown_type' WHEN _csv IS NULL THEN 'bad_json' END"
    csv_order_arrays = {
        rec_type: f"array({', '.join(map(field_exprs.get, names))})"
        for rec_type, names in FIELDS_BY_RECORD_TYPE.items()
    }
    fields_sql = _case_by_type_sql(
        field_exprs["rec_type"], csv_order_arrays, otherwise="split(_csv, ',')"
    )
    fields_df = (
        decode_json(lines, JSON_KEYS.values())
        .selectExpr(
            "*",
            f"{_case_by_type_sql(field_exprs['rec_type'], missing_key_checks, default_fault_sql)} AS _fault",
            f"{fields_sql} AS _texts",
        )
        .selectExpr("*", f"{with_pushdown_barrier('_texts')} AS _fields")
    )
    return _route_records(
        _cast_ticks(_canonicalize(fields_df)), kept=lines.drop("value").columns
    )


PARSERS = {"csv": parse_csv_ticks, "json": parse_json_ticks}


def _case_by_type_sql(
    rec_type_sql: str, cases: Mapping[str, str], otherwise: str
) -> str:
    branches = " ".join(
        f"WHEN '{rec_type}' THEN {value}" for rec_type, value in cases.items()
    )
    return f"CASE {rec_type_sql} {branches} ELSE {otherwise} END"


def _canonicalize(lines: DataFrame) -> DataFrame:
    """Add each record column's raw string as ``_<column>``. Columns of the other record type are null."""
    field_exprs = {
        name: f"get(_fields, {index})" for index, name in enumerate(HEADER_COLUMNS)
    }
    for rec_type, value_columns in VALUE_COLUMNS_BY_RECORD_TYPE.items():
        for index, name in enumerate(value_columns, len(HEADER_COLUMNS)):
            field_exprs[name] = (
                f"if({_TYPE_FIELD} = '{rec_type}', get(_fields, {index}), NULL)"
            )
    return lines.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in field_exprs.items())
    )


def _cast_ticks(lines: DataFrame) -> DataFrame:
    """Add the typed record columns. Empty or unparseable strings become null."""
    return lines.selectExpr(
        "*",
        *(
            f"{parse_value_sql(f'_{name}', COLUMN_TYPES[name])} AS {name}"
            for name in RECORD_COLUMNS
        ),
    )


def _route_records(lines: DataFrame, kept: list[str]) -> DataFrame:
    """Route valid lines to their record type's partition and reject the rest with the first applicable reason."""
    has_empty_header_field = " OR ".join(
        f"coalesce(_{name}, '') = ''" for name in HEADER_COLUMNS
    )
    has_failed_cast = " OR ".join(
        f"({name} IS NULL AND _{name} != '')" for name in RECORD_COLUMNS
    )
    reason_sql = f"coalesce(_fault, CASE WHEN {has_empty_header_field} THEN 'missing_key' WHEN {has_failed_cast} THEN 'bad_cast' END)"
    return lines.selectExpr(
        "*", f"{with_pushdown_barrier(reason_sql)} AS reject_reason"
    ).selectExpr(
        *(
            f"if(reject_reason IS NULL, {name}, NULL) AS {name}"
            for name in RECORD_COLUMNS
        ),
        f"if(reject_reason IS NULL, rec_type, '{REJECTED}') AS partition",
        "if(reject_reason IS NULL, NULL, value) AS raw",
        "reject_reason",
        *(f"`{name}`" for name in kept),
    )
