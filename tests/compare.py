"""Compare Spark results with DuckDB SQL over the same snapshot."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TABLES = "daily_trade daily_quote accepted_csv accepted_json landing_csv landing_json corporate_actions".split()


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against a snapshot and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-10
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy())
        )
        first = mismatches[:1]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(first).to_pylist()} != {expected.take(first).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    exact = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact
    }
    sort_keys = pa.table(
        {**exact, **rounded, **{f"{name} in full": table[name] for name in rounded}}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
