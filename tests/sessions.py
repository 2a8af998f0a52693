"""Helpers for creating Spark sessions with isolated configuration and inspecting query plans."""

import io
import uuid
from contextlib import redirect_stdout

from tickloom.settings import HEAVY_KEY_ROWS, MAX_BROADCAST_BYTES

# Treat keys with just a few rows as skewed, and prevent lookup tables from being broadcast.
FORCE_SKEW_CONF = {HEAVY_KEY_ROWS: 3, MAX_BROADCAST_BYTES: 0}


def create_test_session(spark, conf):
    """Create a session with ``conf`` applied and an empty current database."""
    session = spark.newSession()
    database = f"test_{uuid.uuid4().hex}"
    for key, value in conf.items():
        session.conf.set(key, value)
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session


def get_query_plan(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
