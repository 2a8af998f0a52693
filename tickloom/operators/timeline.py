"""Running aggregates over ordered rows that stay parallel under key skew.

A window partitioned by symbol sends all ticks of the most active symbol to one task. A ``Timeline``
first estimates key sizes. If there are no hot keys, its methods use plain windows with a single
shuffle. Otherwise each hot key is range-partitioned into slices (see ``cuts``), and:

1. each slice is reduced to one summary row, using map-side aggregation;
2. a small window over the summaries gives each slice a seed, the aggregate of all preceding slices;
3. the regular window runs per slice, with the seed as its initial value.

Rows exactly on a split point all have the same aggregates. Their seed already includes them, so they
need no relative ordering and can be salted across any number of tasks.

Split points only determine where rows are processed. Any choice gives the same, complete result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.predicates import any_of
from tickloom.operators.cuts import LANE, LANES, SLICE_COLUMN, SplitPoints
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import (
    estimate_key_sizes,
    repeat_rows,
    order_by_selectivity,
    sort_task_count,
)
from tickloom.session import materialize

# ``F.sum``, ``F.min``, ``F.max`` or ``latest``.
AggregateFn = Callable[[Column], Column]
# Maps each output column name to its aggregate function and input expression. Null inputs are ignored.
AggregateSpecs = Mapping[str, tuple[AggregateFn, Column]]
_WindowFrame = Callable[[WindowSpec], WindowSpec]

_MAX_SHUFFLED_VALUES = 6


def latest(value: Column) -> Column:
    """Aggregate to the last non-null value."""
    return F.last(value, ignorenulls=True)


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window partitioned by ``key`` and ordered by the ``position`` column, nulls first."""

    key: tuple[str, ...]
    position: str
    cuts: SplitPoints | None = None
    descending: bool = False
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        inputs: DataFrame | Sequence[DataFrame],
        key: Sequence[str],
        position: str,
        size_tasks: bool = False,
    ) -> Timeline:
        """Build a timeline from the key distribution of ``inputs``. Triggers a job over the key columns.

        A union is faster to measure when passed as a list of its DataFrames. With ``size_tasks``, the
        task count is based on the row count. Spark itself sizes tasks by compressed bytes, which
        greatly underestimates the memory needed to sort wide rows.
        """
        key = order_by_selectivity(key)
        dfs = [inputs] if isinstance(inputs, DataFrame) else inputs
        key_sizes = estimate_key_sizes(dfs, key)
        num_tasks = (
            sort_task_count(dfs[0].sparkSession, key_sizes.total)
            if size_tasks
            else None
        )
        return cls(
            key,
            position,
            SplitPoints.estimate(dfs, key, position, key_sizes, num_tasks),
            tasks=num_tasks,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any key is too large for one task and is split into slices."""
        return self.cuts is not None

    def reversed(self) -> Timeline:
        """Return a copy of this timeline with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def through(
        self, df: DataFrame, agg_specs: AggregateSpecs, tie_break: Sequence[str] = ()
    ) -> DataFrame:
        """Add running aggregates over each key's rows up to and including the current position.

        ``tie_break`` orders values at the same position for the ``latest`` aggregate. Results must
        then be read only from rows that it sorts after those values.
        """
        return self._running(df, agg_specs, tie_break, _range_to_current)

    def before(self, df: DataFrame, agg_specs: AggregateSpecs) -> DataFrame:
        """Add running aggregates over each key's preceding rows. Positions must be unique per key; see ``collapse``."""
        return self._running(df, agg_specs, (), _rows_before_current)

    def collapse(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per key and position, computing any given ``aggregates``."""
        if not self.is_cut:
            # Partition by key so that this aggregation and the surrounding windows share one shuffle.
            df = _repartition_by(df, self.key, self.tasks)
        columns = (*self.key, self.position)
        return (
            df.groupBy(*columns).agg(*aggregates)
            if aggregates
            else df.select(*columns).distinct()
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if any key is split, since the timeline then reads its input twice."""
        return materialize(df) if self.is_cut else df

    def numbered(self, df: DataFrame, output_column: str) -> DataFrame:
        """Return each row's key, position and 1-based row number within the key. Duplicates get consecutive numbers."""
        df, count_spec = df.select(*self.key, self.position), {
            output_column: (F.sum, F.lit(1))
        }
        if not self.is_cut:
            return _with_window_aggregates(
                df, self.key, self._order(), _rows_to_current, count_spec, self.tasks
            )

        on_split_point = F.isnotnull(LANES)
        row_offset = F.coalesce(
            F.sum("count").over(_rows_before_current(self._slices())), F.lit(0)
        )
        slices_df = (
            self.cuts.locate(df, cut_keys_only=True)
            .groupBy(
                *self.key,
                SLICE_COLUMN,
                LANES,
                F.when(on_split_point, F.col(self.position)).alias(self.position),
            )
            .count()
            .withColumn("_seed", F.struct(row_offset.alias(output_column)))
        )
        interior_df = (
            self.cuts.locate(df)
            .filter(~on_split_point)
            .withColumn(LANE, F.lit(None).cast("int"))
        )
        numbered_interior_df = self._from_seeds(
            slices_df.filter(~on_split_point),
            interior_df,
            self._order(),
            _rows_to_current,
            count_spec,
        )
        # Rows on a split point are identical, so regenerate them from their count instead of shuffling them.
        boundary_df = repeat_rows(
            slices_df.filter(on_split_point), "count", output_column
        ).withColumn(
            output_column, F.col("_seed")[output_column] + F.col(output_column)
        )
        return union_ticks(
            *(
                part_df.select(*df.columns, output_column)
                for part_df in (numbered_interior_df, boundary_df)
            )
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, which increases with the position and is 0 for keys that are not split."""
        return (
            self.cuts.locate(df).drop(LANES)
            if self.is_cut
            else df.withColumn(SLICE_COLUMN, F.lit(0))
        )

    def _sorted(self, column: str) -> Column:
        return (
            F.desc_nulls_last(column) if self.descending else F.asc_nulls_first(column)
        )

    def _order(self, tie_break: Sequence[str] = ()) -> list[Column]:
        return [self._sorted(name) for name in (self.position, *tie_break)]

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(self._sorted(SLICE_COLUMN))

    def _running(
        self,
        df: DataFrame,
        agg_specs: AggregateSpecs,
        tie_break: Sequence[str],
        frame: _WindowFrame,
    ) -> DataFrame:
        if not self.is_cut:
            return _with_window_aggregates(
                df, self.key, self._order(tie_break), frame, agg_specs, self.tasks
            )
        seeds_df = self._seeds(df, agg_specs, tie_break, frame)
        sliced_df = self.cuts.assign_lanes(self.cuts.locate(df))
        aggregated_df = self._from_seeds(
            seeds_df, sliced_df, self._order(tie_break), frame, agg_specs
        )
        return aggregated_df.select(*dict.fromkeys((*df.columns, *agg_specs)))

    def _seeds(
        self,
        df: DataFrame,
        agg_specs: AggregateSpecs,
        tie_break: Sequence[str],
        frame: _WindowFrame,
    ) -> DataFrame:
        """Return one row per slice and salt bucket of each split key, with its initial aggregate values in ``_seed``."""
        agg_fns = {name: agg_fn for name, (agg_fn, _) in agg_specs.items()}

        def aggregate_slice(name: str) -> Column:
            if agg_fns[name] is not latest:
                return agg_fns[name](F.col(name))
            sort_key = F.when(F.isnotnull(name), F.struct(self.position, *tie_break))
            return (
                F.min_by(name, sort_key)
                if self.descending
                else F.max_by(name, sort_key)
            )

        def build_seed(name: str) -> Column:
            aggregate = agg_fns[name](F.col(name))
            slice_window = self._slices()
            return F.when(
                F.isnull(LANES), aggregate.over(_rows_before_current(slice_window))
            ).otherwise(aggregate.over(frame(slice_window)))

        # The filter lets Spark prune inputs that contribute no values, such as the quotes in an as-of join.
        values_df = df.withColumns(
            {name: value for name, (_, value) in agg_specs.items()}
        )
        contributions_df = self.cuts.locate(
            values_df.filter(any_of(map(F.isnotnull, agg_fns))), cut_keys_only=True
        )
        return (
            union_ticks(contributions_df, self.cuts.slices())
            .groupBy(SLICE_COLUMN, LANES, *self.key)
            .agg(*(aggregate_slice(name).alias(name) for name in agg_fns))
            .select(
                *self.key,
                SLICE_COLUMN,
                LANES,
                F.struct(*(build_seed(name).alias(name) for name in agg_fns)).alias(
                    "_seed"
                ),
            )
            .withColumn(LANE, F.explode_outer(F.sequence(F.lit(0), F.col(LANES) - 1)))
        )

    def _from_seeds(
        self,
        seeds_df: DataFrame,
        sliced_df: DataFrame,
        sort_order: Sequence[Column],
        frame: _WindowFrame,
        agg_specs: AggregateSpecs,
    ) -> DataFrame:
        """Add running aggregates to ``sliced_df`` within each slice and salt bucket, starting from its seed row."""
        combined_df = union_ticks(
            sliced_df.withColumn("_is_row", F.lit(True)),
            seeds_df.withColumn("_is_row", F.lit(False)),
        )
        seeded_specs = {
            name: (
                agg_fn,
                F.when(~F.col("_is_row"), F.col("_seed")[name]).when(
                    F.isnull(LANE), value
                ),
            )
            for name, (agg_fn, value) in agg_specs.items()
        }
        # The leading hash lets the sort distinguish window partitions without comparing symbol strings.
        partition_columns = (*self.key, SLICE_COLUMN, LANE)
        hashed_df = combined_df.withColumn("_lane_hash", F.xxhash64(*partition_columns))
        aggregated_df = _with_window_aggregates(
            hashed_df,
            ("_lane_hash", *partition_columns),
            [F.col("_is_row"), *sort_order],
            frame,
            seeded_specs,
            self.tasks,
        )
        return aggregated_df.filter("_is_row")


def _with_window_aggregates(
    df: DataFrame,
    partition_columns: Sequence[str],
    sort_order: Sequence[Column],
    frame: _WindowFrame,
    agg_specs: AggregateSpecs,
    num_tasks: int | None,
) -> DataFrame:
    """Add the aggregates in ``agg_specs`` using a plain window."""
    if len(agg_specs) > _MAX_SHUFFLED_VALUES:
        # Spark evaluates a window's input expressions before its shuffle unless the rows are already partitioned.
        df = _repartition_by(df, partition_columns, num_tasks).sortWithinPartitions(
            *partition_columns, *sort_order
        )
    elif num_tasks:
        df = _repartition_by(df, partition_columns, num_tasks)
    window = frame(Window.partitionBy(*partition_columns).orderBy(*sort_order))
    return df.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in agg_specs.items()
        }
    )


def _repartition_by(
    df: DataFrame, partition_columns: Sequence[str], num_tasks: int | None
) -> DataFrame:
    return (
        df.repartition(num_tasks, *partition_columns)
        if num_tasks
        else df.repartition(*partition_columns)
    )


def _range_to_current(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_to_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
