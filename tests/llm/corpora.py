"""Helpers for building and querying small test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc_key row_nb spans score label count node words shingle length lane rank ids held_out _lane".split()


def create_corpus_df(spark, rows, schema=SCHEMA):
    """Create a DataFrame with three partitions from ``rows``. Missing trailing values are filled with null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = {
        name: F.lit(f"my {name}")
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "odd.name": F.create_map(F.lit(1), F.lit(2))}
    )


def generate_text(seed, num_words, vocabulary=5000):
    """Generate deterministic synthetic text whose word sequence varies by seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir, *table_names):
    with duckdb.connect() as conn:
        for name in table_names:
            conn.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))
