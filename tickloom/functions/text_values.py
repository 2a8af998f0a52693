"""SQL expressions for strictly parsing strings into dates, timestamps and numbers.

Spark's casts accept many values that are invalid in a feed (``2020``, ``NaN``, ``1d``, a timestamp with a
time zone), so each value must first match a regex. The cast then rejects invalid dates and out-of-range values.
"""

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "-?[0-9]+"
_PATTERNS_BY_TYPE = {
    "date": _DATE,
    "timestamp_ntz": _DATE + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]{1,6})?",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _INTEGER + "(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?",
}


def parse_value_sql(column: str, data_type: str) -> str:
    """Return SQL that parses ``column`` as ``data_type``, yielding null for invalid values.

    Spaces around dates, timestamps and numbers are ignored.
    """
    if data_type == "string":
        return column
    cast_expr = f"try_cast(if({column} RLIKE r'\\A *{_PATTERNS_BY_TYPE[data_type]} *\\z', {column}, NULL) AS {data_type})"
    return (
        f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        if data_type == "double"
        else cast_expr
    )


def with_pushdown_barrier(expr: str) -> str:
    """Wrap an expensive SQL expression in a pushdown barrier that preserves its value. Use at most one per ``select``.

    Spark cannot push a filter below the barrier, which avoids re-evaluating the expression for every
    reference. The barrier also starts a new codegen method, and the JVM only JIT-compiles methods under 8 KB.
    """
    return f"explode(array({expr}))"
