"""As-of join: enrich each row with the values in effect at its timestamp."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROSECOND
from tickloom.functions.predicates import all_not_null
from tickloom.operators.records import union_ticks
from tickloom.operators.timeline import Timeline, latest
from tickloom.schema import SESSION_KEY, TRADE_ORDER


def asof_fill(
    rows: DataFrame,
    source: DataFrame,
    values: Mapping[str, Column],
    key: Sequence[str] = SESSION_KEY,
    order: Sequence[str] = TRADE_ORDER,
    direction: str = "backward",
    allow_exact: bool = True,
    opening: DataFrame | None = None,
    prepare: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Add ``values`` from ``source`` to every row as of its timestamp.

    Null join keys and timestamps never match, and no row is dropped or duplicated. Both sides are unioned into one
    ordered stream, which requires a sort but avoids a range join.

    Args:
        values: Expressions over ``source``. Each is filled independently from the nearest source
            row with the same key where it is not null.
        order: The time column shared by both sides, followed by tie-breaker columns in ``source``.
        direction: ``"backward"`` matches earlier source rows, ``"forward"`` matches later ones.
        allow_exact: Whether a source row with an equal timestamp matches.
        opening: Per-key constants, at most one row per key. Its non-key columns are added to all rows
            with that key, even those with a null timestamp, in the same shuffle and without a join.
        prepare: Callback that adds expensive columns to ``source``. It runs after the keys have been
            profiled and receives the resulting ``timeline``. Its result is computed only once.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(
            f"direction must be 'backward' or 'forward', not {direction!r}"
        )
    if opening is not None and direction == "forward":
        raise ValueError("opening values can only be carried by a backward fill")
    # On equal timestamps, source rows (_turn = 0) are scanned before the rows they fill.
    sign = 1 if direction == "backward" else -1
    time_col, *tie_break_cols = order
    effective_time = (
        F.col(time_col) if allow_exact else F.col(time_col) + F.lit(sign * MICROSECOND)
    )
    tie_breakers = {
        f"_tie_{index}": F.col(name) for index, name in enumerate(tie_break_cols)
    }

    source = source.filter(all_not_null(*key, time_col))
    left_df = rows.withColumns({"_at": F.col(time_col), "_turn": F.lit(sign)})
    timeline = Timeline.measure(
        [left_df, source.withColumn("_at", effective_time)], key, "_at", size_tasks=True
    )

    fields = {"_at": effective_time, "_turn": F.lit(0), **tie_breakers, **values}
    columns = (*key, *(value.alias(name) for name, value in fields.items()))
    right_df = (prepare(source, timeline=timeline) if prepare else source).select(
        *columns
    )
    right_df = timeline.reusable(right_df) if prepare else right_df
    unioned, constant_cols = union_ticks(left_df, right_df), []
    if opening is not None:
        unioned, constant_cols = (
            union_ticks(unioned, opening.filter(all_not_null(*key))),
            opening.drop(*key).columns,
        )

    fill_aggs = {name: (latest, F.col(name)) for name in (*values, *constant_cols)}
    filled = (timeline if sign > 0 else timeline.reversed()).through(
        unioned, fill_aggs, tie_break=("_turn", *tie_breakers)
    )
    value_cols = [
        F.when(all_not_null(time_col), F.col(name)).alias(name) for name in values
    ]
    return filled.filter(F.col("_turn") == sign).select(
        *rows.columns, *value_cols, *constant_cols
    )
