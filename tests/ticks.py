"""Builders for test ticks. Times are given in seconds after 10:00."""

from datetime import date, datetime, time, timedelta

import pyarrow as pa

from tickloom.schema import (
    COLUMN_TYPES,
    LOADED_COLUMNS,
    QUOTE_COLUMNS,
    TRADE_COLUMNS,
    build_schema_ddl,
)

DAY = date(2020, 8, 6)

_ARROW_TYPES = {
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}


def days_before(days: int) -> date:
    return DAY - timedelta(days=days)


def make_timestamp(seconds: float, day: date = DAY) -> datetime:
    return datetime.combine(day, time(10)) + timedelta(seconds=seconds)


def _tick(
    rec_type: str, seconds: float, day: date, seq: int | None, delay: float
) -> dict:
    time_fields = {
        "trade_dt": day,
        "event_tm": make_timestamp(seconds, day),
        "arrival_tm": make_timestamp(seconds + delay, day),
    }
    return {
        "rec_type": rec_type,
        "symbol": "AAA",
        "exchange": "NORTHX",
        "event_seq_nb": seq,
        **time_fields,
    }


def make_trade(seconds, price, size=100, day=DAY, seq=1, delay=1, **other) -> dict:
    return {
        **_tick("T", seconds, day, seq, delay),
        "trade_pr": price,
        "trade_size": size,
        **other,
    }


def quote(seconds, bid=10.0, ask=11.0, day=DAY, seq=1, delay=1, **other) -> dict:
    quote_fields = {"bid_pr": bid, "bid_size": 100, "ask_pr": ask, "ask_size": 100}
    return {**_tick("Q", seconds, day, seq, delay), **quote_fields, **other}


def to_arrow_table(rows: list[dict], columns) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[COLUMN_TYPES[name]]) for name in columns])
    )


def records(spark, *rows: dict, columns=LOADED_COLUMNS):
    return spark.createDataFrame(
        to_arrow_table(list(rows), columns), build_schema_ddl(columns)
    )


def trades(spark, *rows: dict):
    return records(spark, *rows, columns=TRADE_COLUMNS)


def quotes(spark, *rows: dict):
    return records(spark, *rows, columns=QUOTE_COLUMNS)


def values(df, *columns: str, order=("trade_dt", "event_tm")) -> list:
    """Collect ``columns`` sorted by ``order``, as scalars for one column or tuples for several."""
    rows = df.orderBy(*order, *columns).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
