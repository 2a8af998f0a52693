"""Test line parsing against handcrafted cases and a Python reference parser. All lines, valid or corrupt, are synthetic."""

import json
import math
import random
import re
from datetime import date, datetime

import pyarrow as pa
import pytest

from tests.odd_snapshot import csv_line, json_line
from tests.sessions import get_query_plan, create_test_session
from tests.ticks import quote, make_trade
from tickloom.operators.json_lines import JSON_KEYS, decode_json
from tickloom.operators.parsing import PARSERS
from tickloom.schema import (
    COLUMN_TYPES,
    FIELDS_BY_RECORD_TYPE,
    FORMATS,
    HEADER_COLUMNS,
    RECORD_COLUMNS,
)
from tickloom.sources.tick_data import SnapshotTickData

CSV_TRADE = csv_line(make_trade(0, 30.45))
JSON_TRADE = json_line(make_trade(0, 30.45))

EXPECTED_REJECT_REASONS = {
    "csv": {
        CSV_TRADE: None,
        CSV_TRADE + ",surplus": None,
        CSV_TRADE.replace("30.45", " 3.045e1 "): None,
        CSV_TRADE.replace("30.45", ""): None,
        "": "bad_arity",
        "a,b": "bad_arity",
        "a,b,c": "unknown_type",
        CSV_TRADE.replace(",T,", ",t,"): "unknown_type",
        CSV_TRADE.replace(",T,", ",Q,"): "bad_arity",
        CSV_TRADE.replace("AAA", "").replace("30.45", "x"): "missing_key",
        CSV_TRADE.replace("30.45", " "): "bad_cast",
        CSV_TRADE.replace("30.45", "NaN"): "bad_cast",
        CSV_TRADE.replace("30.45", "1e999"): "bad_cast",
        CSV_TRADE.replace("30.45", '"30.45"'): "bad_cast",
        CSV_TRADE.replace(",100", ",2147483648"): "bad_cast",
        CSV_TRADE.replace("08-06,", "02-30,"): "bad_cast",
        CSV_TRADE.replace("10:00:00", "24:00:00"): "bad_cast",
        CSV_TRADE.replace("10:00:00", "10:00:00Z"): "bad_cast",
    },
    "json": {
        JSON_TRADE: None,
        f" {JSON_TRADE}\t": None,
        JSON_TRADE.replace("30.45", '"30.45"'): None,
        JSON_TRADE.replace("30.45", "null"): None,
        JSON_TRADE.replace("AAA", "A,\\u00c5"): None,
        JSON_TRADE.replace("}", ', "price": 7}'): None,
        JSON_TRADE.replace("}", ', "origin": {"price": "x"}, "auto": true}'): None,
        "": "bad_json",
        "null": "bad_json",
        JSON_TRADE[:-1]: "bad_json",
        JSON_TRADE * 2: "bad_json",
        f"{JSON_TRADE},{JSON_TRADE}": "bad_json",
        f"[{JSON_TRADE}]": "bad_json",
        JSON_TRADE + "]}": "bad_json",
        JSON_TRADE.replace('"', "'"): "bad_json",
        JSON_TRADE.replace("30.45", "NaN"): "bad_json",
        JSON_TRADE.replace("30.45", "030.45"): "bad_json",
        CSV_TRADE: "bad_json",
        "{}": "unknown_type",
        JSON_TRADE.replace("event_type", "EVENT_TYPE"): "unknown_type",
        JSON_TRADE.replace('"T"', '"Q"'): "missing_key",
        JSON_TRADE.replace("}", ', "symbol": null}'): "missing_key",
        JSON_TRADE.replace(": 100", ": 100.0"): "bad_cast",
        JSON_TRADE.replace("30.45", "true"): "bad_cast",
    },
}

_DATE = r"\d{4}-\d\d-\d\d"
_FIELD_PARSERS = {
    "date": (_DATE, date.fromisoformat, lambda value: True),
    "timestamp_ntz": (
        _DATE + r"[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?",
        datetime.fromisoformat,
        lambda value: True,
    ),
    "int": (r"-?\d+", int, lambda value: -(2**31) <= value < 2**31),
    "bigint": (r"-?\d+", int, lambda value: -(2**63) <= value < 2**63),
    "double": (r"-?\d+(\.\d+)?([eE][-+]?\d+)?", float, math.isfinite),
}


class RejectedRecordError(Exception):
    pass


def extract_csv_fields(line):
    fields = line.split(",")
    if len(fields) >= 3 and fields[2] not in FIELDS_BY_RECORD_TYPE:
        raise RejectedRecordError("unknown_type")
    if len(fields) < 3 or len(fields) < len(FIELDS_BY_RECORD_TYPE[fields[2]]):
        raise RejectedRecordError("bad_arity")
    return dict(zip(FIELDS_BY_RECORD_TYPE[fields[2]], fields))


def extract_json_fields(line):
    try:
        payload = {
            **json.loads(line, parse_int=str, parse_float=str, parse_constant=int)
        }
    except (ValueError, TypeError):
        raise RejectedRecordError("bad_json") from None
    field_names = FIELDS_BY_RECORD_TYPE.get(str(payload.get("event_type")))
    if field_names is None:
        raise RejectedRecordError("unknown_type")
    if any(JSON_KEYS[name] not in payload for name in field_names):
        raise RejectedRecordError("missing_key")
    return {
        name: "" if payload[JSON_KEYS[name]] is None else str(payload[JSON_KEYS[name]])
        for name in field_names
    }


def cast_field(name, text):
    if not text or COLUMN_TYPES[name] == "string":
        return text or None
    pattern, convert, in_range = _FIELD_PARSERS[COLUMN_TYPES[name]]
    try:
        if re.fullmatch(f" *{pattern} *", text, re.ASCII) and in_range(
            value := convert(text.strip())
        ):
            return value
    except ValueError:
        pass
    raise RejectedRecordError("bad_cast")


def parse_in_python(fmt, line):
    row = dict.fromkeys((*RECORD_COLUMNS, "raw", "reject_reason"))
    try:
        fields = extract_csv_fields(line) if fmt == "csv" else extract_json_fields(line)
        if not all(fields[name] for name in HEADER_COLUMNS):
            raise RejectedRecordError("missing_key")
        return (
            row
            | {name: cast_field(name, text) for name, text in fields.items()}
            | {"partition": fields["rec_type"]}
        )
    except RejectedRecordError as exc:
        return row | {"partition": "B", "raw": line, "reject_reason": str(exc)}


def parse_in_spark(spark, fmt, lines):
    df = spark.createDataFrame(pa.table({"line": lines, "value": lines}))
    return {row.pop("line"): row for row in PARSERS[fmt](df).toArrow().to_pylist()}


def corrupt_line(rng, line):
    for _ in range(rng.choice([0, 1, 1, 2])):
        start = rng.randrange(len(line))
        replacement = rng.choice([*'0169-.,:" eT{}[]\\\t٣', "", "", "null", "9" * 18])
        line = line[:start] + replacement + line[start + rng.choice([0, 1, 1, 3, 12]) :]
    return line


@pytest.mark.parametrize("fmt", FORMATS)
def test_assigns_first_matching_reject_reason(spark, fmt):
    parsed = parse_in_spark(spark, fmt, list(EXPECTED_REJECT_REASONS[fmt]))
    assert {
        line: row["reject_reason"] for line, row in parsed.items()
    } == EXPECTED_REJECT_REASONS[fmt]
    assert parsed == {
        line: parse_in_python(fmt, line) for line in EXPECTED_REJECT_REASONS[fmt]
    }


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("fmt", FORMATS)
def test_fuzzed_lines_match_python_parser(spark, fmt, ansi):
    rng = random.Random(5)
    records = [
        make_trade(0.25, 30),
        make_trade(7, None, seq=2**40),
        quote(1.000001, 30.45, 30.5),
    ]
    valid_lines = [
        csv_line(record) if fmt == "csv" else json_line(record) for record in records
    ]
    valid_lines += [
        line.replace(", ", ",").replace(": ", ":").replace("}", ',"auto":true,"v":"2"}')
        for line in valid_lines
    ]
    lines = sorted({corrupt_line(rng, rng.choice(valid_lines)) for _ in range(8000)})
    parsed = parse_in_spark(
        create_test_session(spark, {"spark.sql.ansi.enabled": ansi}), fmt, lines
    )
    assert [line for line in lines if parsed[line] != parse_in_python(fmt, line)] == []
    assert len({row["reject_reason"] for row in parsed.values()}) == 5


def test_csv_and_json_parse_to_same_records_including_integer_prices(spark):
    records = [make_trade(0, 30), make_trade(1, 30.45), quote(2, bid=30.45)]
    from_csv = parse_in_spark(spark, "csv", [csv_line(record) for record in records])
    from_json = parse_in_spark(spark, "json", [json_line(record) for record in records])
    for record in records:
        assert from_csv[csv_line(record)] == from_json[json_line(record)]
        assert record.items() <= from_json[json_line(record)].items()


def test_most_json_lines_bypass_json_parser(spark, small_dir):
    decoded = decode_json(SnapshotTickData(spark, small_dir).landed_lines("json"))
    assert decoded.selectExpr("count(_csv) / count(*)").first()[0] > 0.9


@pytest.mark.parametrize("fmt", FORMATS)
def test_parser_codegen_stays_under_jit_method_size_limit(spark, small_dir, fmt):
    session = create_test_session(spark, {"spark.sql.adaptive.enabled": False})
    parsed = PARSERS[fmt](SnapshotTickData(session, small_dir).landed_lines(fmt))
    assert not re.search("Python|Exchange", get_query_plan(parsed))
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(parsed, "codegen")
                ),
            )
        )
        < 8000
    )
