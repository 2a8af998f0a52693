"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.queries import (
    analytical,
    estimates,
    landing,
    loading,
    market,
    quality,
    streams,
    trading,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        landing,
        loading,
        analytical,
        quality,
        trading,
        market,
        streams,
        estimates,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
