"""Generate a small synthetic test snapshot with many ties, boundary values, nulls and duplicates."""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.ticks import to_arrow_table, make_trade
from tickloom.operators.json_lines import JSON_KEYS
from tickloom.schema import (
    ACTION_COLUMNS,
    FIELDS_BY_RECORD_TYPE,
    HEADER_COLUMNS,
    QUOTE_COLUMNS,
    RECORD_COLUMNS,
    TRADE_COLUMNS,
    VALUE_COLUMNS_BY_RECORD_TYPE,
)

_COLUMNS = {
    "daily_trade": TRADE_COLUMNS,
    "daily_quote": QUOTE_COLUMNS,
    "accepted_csv": (*RECORD_COLUMNS, "partition"),
    "accepted_json": (*RECORD_COLUMNS, "partition"),
    "landing_csv": ("source_file", "value"),
    "landing_json": ("source_file", "value"),
    "corporate_actions": ACTION_COLUMNS,
}
# Adjacent dates are one, seven and eight days apart, to cover both sides of the prior-close lookback limit.
LOADED_DAYS = [
    date(2020, 7, 21),
    date(2020, 7, 29),
    date(2020, 8, 5),
    date(2020, 8, 6),
    date(2020, 8, 6),
]
ACCEPTED_DAYS = [
    date(2020, 7, 29),
    date(2020, 8, 5),
    date(2020, 8, 7),
    date(2020, 8, 11),
]
LANDED_DAYS = [date(2020, 8, 11), date(2020, 8, 12), date(2020, 8, 13)]
# The last two symbols sort differently by code point and by UTF-16 code unit.
_SYMBOLS = ["AAA"] * 6 + ["aaa", "AAA ", "ＡＡＡ", "𝐀"]
_EXCHANGES = ["NORTHX"] * 3 + ["EASTX", "eastx"]
_PRICES = (
    [100.0] * 6
    + [100.5, 99.5, 100.25, 105.0, 95.0, 105.0001, 100.1, 100.2, 100.3] * 2
    + [0.0, -1.0, 1e9, 0.0001]
)
_SIZES = [1, 100, 100, 250, 0, -5, 2**31 - 1]
_MINUTE_OFFSETS = [-600, -5, 0, 0, 1, 5, 6, 10, 30, 31, 35, 60, 385, 390, 720, 900]
_TIMESTAMP_JITTERS = [
    timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 500_000)
]


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a snapshot with the given rows. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), columns),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> str:
    """Write the odd snapshot. In each typed table, a third of the rows are copies of one row."""
    rng = random.Random(seed)
    trades = _generate_records(rng, "T", LOADED_DAYS, 500)
    quotes = _generate_records(rng, "Q", LOADED_DAYS, 600)
    quotes += [
        {
            **_generate_record(rng, "Q", LOADED_DAYS[-1:]),
            "symbol": "AAA",
            "exchange": f"X{n}",
        }
        for n in range(30)
    ]
    accepted = _generate_records(rng, "TQ", ACCEPTED_DAYS, 500)
    records_to_resend = rng.sample(trades + quotes, 120)
    accepted += [
        _generate_resent_record(rng, record)
        for record in records_to_resend
        if record["trade_dt"] != LOADED_DAYS[0]
    ]
    accepted = [{**record, "partition": record["rec_type"]} for record in accepted] + [
        {"partition": "B"}
    ] * 4
    accepted.append({**accepted[0], "rec_type": None})
    rng.shuffle(accepted)
    landing_records = _generate_records(rng, "TQ", LANDED_DAYS, 300)
    return write_snapshot(
        snapshot_dir,
        daily_trade=trades + _generate_sparse_trades(),
        daily_quote=quotes + _generate_correlated_quotes(rng),
        accepted_csv=accepted[::2],
        accepted_json=accepted[1::2],
        landing_csv=_generate_landing_rows(
            rng, "csv", map(csv_line, landing_records[::2])
        ),
        landing_json=_generate_landing_rows(
            rng, "json", map(json_line, landing_records[1::2])
        ),
        corporate_actions=_generate_corporate_actions(rng),
    )


def csv_line(record: dict) -> str:
    """Serialize a record in the exchange's CSV format."""
    values = (record[name] for name in FIELDS_BY_RECORD_TYPE[record["rec_type"]])
    return ",".join("" if value is None else str(value) for value in values)


def json_line(record: dict) -> str:
    """Serialize a record in the exchange's JSON format."""
    return json.dumps(
        {
            JSON_KEYS[name]: record[name]
            for name in FIELDS_BY_RECORD_TYPE[record["rec_type"]]
        },
        default=str,
    )


def _generate_values(rng: random.Random, rec_type: str) -> dict:
    value_pools = {
        name: _PRICES if name.endswith("_pr") else _SIZES
        for name in VALUE_COLUMNS_BY_RECORD_TYPE[rec_type]
    }
    return {
        name: None if rng.random() < 0.08 else rng.choice(pool)
        for name, pool in value_pools.items()
    }


def _generate_record(rng: random.Random, rec_type: str, days: list[date]) -> dict:
    day = rng.choice(days)
    event_time = (
        datetime.combine(day, time(9, 30))
        + timedelta(minutes=rng.choice(_MINUTE_OFFSETS))
        + rng.choice(_TIMESTAMP_JITTERS)
    )
    arrival_time = rng.choice(
        [event_time] * 4
        + [datetime.combine(day, time(17)), event_time + timedelta(days=2)]
    )
    header = {
        "trade_dt": day,
        "symbol": rng.choice(_SYMBOLS),
        "exchange": rng.choice(_EXCHANGES),
        "event_tm": event_time,
        "event_seq_nb": rng.choice([-3, 1, 2, 3, 5, 9, 2**62]),
        "arrival_tm": arrival_time + rng.choice(_TIMESTAMP_JITTERS),
    }
    header = {
        name: None if rng.random() < 0.03 else value for name, value in header.items()
    }
    return {**header, "rec_type": rec_type, **_generate_values(rng, rec_type)}


def _generate_resent_record(rng: random.Random, record: dict) -> dict:
    arrival_time = record["arrival_tm"] and record["arrival_tm"] + timedelta(
        minutes=rng.choice([-60, 0, 1, 600])
    )
    return {
        **record,
        "arrival_tm": arrival_time,
        **rng.choice([{}, _generate_values(rng, record["rec_type"])]),
    }


def _generate_records(
    rng: random.Random, rec_types: str, days: list[date], count: int
) -> list[dict]:
    records = [_generate_record(rng, rng.choice(rec_types), days) for _ in range(count)]
    records += [
        _generate_resent_record(rng, record)
        for record in rng.choices(records, k=count // 3)
    ]
    timestamp = datetime.combine(days[-1], time(10))
    header = dict(
        zip(
            HEADER_COLUMNS,
            (days[-1], timestamp, rec_types[0], "AAA", timestamp, 2, "NORTHX"),
        )
    )
    duplicate_record = {
        **header,
        **dict(
            zip(VALUE_COLUMNS_BY_RECORD_TYPE[rec_types[0]], (100.1, 100, 100.3, 100))
        ),
    }
    return records + [duplicate_record] * (len(records) // 2)


def _generate_corporate_actions(rng: random.Random) -> list[dict]:
    """Generate splits and dividends on and around the loaded days, including duplicate and invalid rows."""
    days = [day + timedelta(days=offset) for day in LOADED_DAYS for offset in (0, 1, 3)]
    value_pools = (
        [*_SYMBOLS, None],
        [*days, None],
        ["split", "dividend"],
        [0.5, 0.99, 2.0, 0.0, -1.0, None],
    )
    actions = [
        dict(zip(ACTION_COLUMNS, map(rng.choice, value_pools))) for _ in range(60)
    ]
    return actions + actions[:20]


def _generate_sparse_trades() -> list[dict]:
    """Generate trades for newly listed, suspended and delisted symbols."""
    days_by_symbol = {
        "NEW": LOADED_DAYS[2:4],
        "HALTED": LOADED_DAYS[::3],
        "GONE": LOADED_DAYS[:1],
        "ONCE": LOADED_DAYS[1:2],
    }
    return [
        make_trade(0, 10.0, day=day, symbol=symbol)
        for symbol in days_by_symbol
        for day in days_by_symbol[symbol]
    ]


def _generate_correlated_quotes(rng: random.Random) -> list[dict]:
    """Generate quotes with random gaps for symbols driven by two common factors, plus one constant-price symbol."""
    quotes = []
    for day in sorted(set(LOADED_DAYS)):
        for bucket in range(9):
            timestamp = datetime.combine(day, time(10)) + bucket * timedelta(minutes=30)
            factor_a, factor_b = rng.gauss(0, 1), rng.gauss(0, 1)
            price_offsets = {
                f"S{n}": math.cos(n * 0.6) * factor_a + math.sin(n * 0.6) * factor_b
                for n in (0, 1, 2, 3, 6, 7)
            }
            for symbol, price_offset in {**price_offsets, "FLAT": 0}.items():
                if rng.random() < 0.95:
                    bid = round(50 + price_offset, 2)
                    values = (
                        day,
                        timestamp,
                        "Q",
                        symbol,
                        timestamp,
                        bucket,
                        "EASTX",
                        bid,
                        100,
                        round(bid + 0.02, 2),
                        100,
                    )
                    quotes.append(dict(zip(FIELDS_BY_RECORD_TYPE["Q"], values)))
    return quotes


def _generate_landing_rows(rng: random.Random, fmt: str, lines) -> list[dict]:
    """Distribute lines across files with edge-case names, deliberately corrupting some lines. One file is delivered twice."""
    file_names = [
        "EASTX/a.txt",
        "EASTX/b 1+%41[x].txt",
        "NORTHX/a.txt",
        "eastx/{a,b}.txt",
    ]
    file_names += [
        "EASTX/_x.txt",
        "EASTX/.x.txt",
        "EASTX/feed 10:30+%41.txt",
        "_X/~escaped~a.txt",
    ]
    paths = [
        f"input_data/{fmt}/{day}/{name}"
        for day in LANDED_DAYS[1:]
        for name in file_names
    ]
    rows = []
    for line in lines:
        corrupted = [line[:40], line * 2, "", " ", f"[{line}]", f"\ufeff{line}"]
        rows.append(
            {
                "source_file": rng.choice(paths),
                "value": rng.choice([line] * 20 + corrupted),
            }
        )
    rows += [
        {
            "source_file": paths[0].replace("a.txt", "marked.txt"),
            "value": f"\ufeff{line}",
        }
    ] * 2
    duplicate_path = paths[0].replace("a.txt", "again.txt")
    return rows + [
        {**row, "source_file": duplicate_path}
        for row in reversed(rows)
        if row["source_file"] == paths[0]
    ]
