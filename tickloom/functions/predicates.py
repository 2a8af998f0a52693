"""Filter predicates that select valid ticks for a calculation. All support Parquet predicate pushdown."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schema import SESSION_KEY


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def all_positive(*columns: str) -> Column:
    """Match rows where all the given columns are greater than zero."""
    return all_of(F.col(name) > 0 for name in columns)


def has_session_and_time() -> Column:
    """Match ticks with a non-null session key and event time, both needed to order them within a session."""
    return all_not_null(*SESSION_KEY, "event_tm")


def is_priced_trade() -> Column:
    """Match trades with a session key, an event time and a positive price."""
    return has_session_and_time() & all_positive("trade_pr")


def is_priced_and_sized_trade() -> Column:
    """Match trades with a session key, an event time, and a positive price and size."""
    return has_session_and_time() & all_positive("trade_pr", "trade_size")


def is_two_sided_quote() -> Column:
    """Match quotes with a positive bid and an ask at or above the bid."""
    return all_positive("bid_pr") & (F.col("bid_pr") <= F.col("ask_pr"))
