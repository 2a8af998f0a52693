"""Detect significant price moves. Each move's price becomes the anchor (reference price) for the next.

The rule is sequential, so tasks scan trades in sorted order. Skewed sessions are still processed
in parallel: each slice first computes its closing anchor for every possible opening anchor.
Chaining these small transition tables gives each slice its actual opening anchor, after which all
slices are scanned independently.
"""

from bisect import insort
from collections.abc import Iterable, Iterator
from fractions import Fraction
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.functions.prices import PRICE_SCALE, percent_to_fraction, to_price_units
from tickloom.operators.cuts import SLICE_COLUMN
from tickloom.operators.records import union_ticks
from tickloom.operators.tape import trade_sequence
from tickloom.schema import SESSION_KEY
from tickloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel anchor before a session's first trade. Any price meets the threshold and replaces it.
_NO_ANCHOR = 0
_FULL_ANCHOR_RANGE = (_NO_ANCHOR, 2**63 - 1)


def find_significant_moves(trades_df: DataFrame, percent: float = 0.5) -> DataFrame:
    """Return the trades priced at least ``percent`` away from the anchor, which starts at the session's first price."""
    if not 0 < percent < 100:
        raise ValueError(f"percent must lie strictly between 0 and 100, not {percent}")
    threshold = percent_to_fraction(percent)
    timeline, sequence_df = trade_sequence(trades_df)
    if timeline.is_cut:
        sequence_df = materialize(timeline.collapse(sequence_df))
    sequence_df = sequence_df.withColumn("price", to_price_units("trade.trade_pr"))
    sliced_df = timeline.sliced(sequence_df)
    if timeline.is_cut:
        sliced_df = union_ticks(
            sliced_df,
            _opening_anchors(
                timeline.cuts.locate(sequence_df, cut_keys_only=True), threshold
            ),
        )
    moves_df = timeline.reusable(_walk(sliced_df, threshold).drop(SLICE_COLUMN))
    moves_df = timeline.through(moves_df, {"move_nb": (F.sum, F.lit(1))})
    anchor_price = F.col("anchor") / PRICE_SCALE
    return moves_df.select(
        *SESSION_KEY,
        "move_nb",
        "trade.event_tm",
        "trade.trade_pr",
        anchor_price.alias("anchor_pr"),
    )


def _walk(sliced_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Scan each slice and return its moves with their ``anchor``. A slice's first row only initializes the anchor."""

    def detect_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = _NO_ANCHOR
        numerator = threshold.numerator
        denominator = threshold.denominator
        for batch in batches:
            move_indices, anchors = [], []
            prices, is_slice_start = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in ("price", "opens")
            )
            for index, price in enumerate(prices):
                if is_slice_start[index]:
                    anchor = price
                elif abs(price - anchor) * denominator >= anchor * numerator:
                    move_indices.append(index)
                    anchors.append(anchor)
                    anchor = price
            yield batch.take(pa.array(move_indices, pa.int64())).append_column(
                "anchor", pa.array(anchors, pa.int64())
            )

    # A trade that repeats the previous price is never a move, so filter it out before it leaves the JVM.
    previous_price = F.lag("price").over(
        Window.partitionBy(*SESSION_KEY, SLICE_COLUMN).orderBy("trade")
    )
    flagged_df = sliced_df.withColumns(
        {
            "opens": previous_price.isNull(),
            "repeats": previous_price.eqNullSafe(F.col("price")),
        }
    )
    sorted_df = (
        flagged_df.where("NOT repeats")
        .drop("repeats")
        .sortWithinPartitions(*SESSION_KEY, SLICE_COLUMN, "trade")
    )
    return sorted_df.mapInArrow(
        detect_moves, StructType([*sorted_df.schema, StructField("anchor", LongType())])
    )


def _opening_anchors(sliced_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each slice's opening anchor as ``price``, omitting the first slice of each session."""

    def build_transitions(key: tuple, trades_pdf: pd.DataFrame) -> pd.DataFrame:
        prices = trades_pdf.sort_values("place")["price"].tolist()
        return pd.DataFrame(
            [(*key, *transition) for transition in closing_anchors(prices, threshold)]
        )

    def chain_transitions(key: tuple, transitions_pdf: pd.DataFrame) -> pd.DataFrame:
        anchor, opening_by_slice = _NO_ANCHOR, {}
        for slice_id, low, high, closing_anchor in transitions_pdf.sort_values(
            SLICE_COLUMN
        )[[SLICE_COLUMN, "low", "high", "closing"]].to_numpy():
            if low <= opening_by_slice.setdefault(slice_id, anchor) <= high:
                anchor = closing_anchor
        return pd.DataFrame([(*key, *entry) for entry in opening_by_slice.items()])

    key_schema = f"trade_dt date, symbol string, exchange string, {SLICE_COLUMN} int"
    row_number = F.row_number().over(
        Window.partitionBy(*SESSION_KEY, SLICE_COLUMN).orderBy("trade")
    )
    return (
        sliced_df.select(*SESSION_KEY, SLICE_COLUMN, "price", row_number.alias("place"))
        .groupBy(*SESSION_KEY, SLICE_COLUMN)
        .applyInPandas(
            build_transitions, f"{key_schema}, low bigint, high bigint, closing bigint"
        )
        .groupBy(*SESSION_KEY)
        .applyInPandas(chain_transitions, f"{key_schema}, price bigint")
        .where(F.col("price") != _NO_ANCHOR)
    )


def closing_anchors(
    prices: Iterable[int], threshold: Fraction
) -> list[tuple[int, int, int]]:
    """Map ranges of opening anchors to closing anchors, as ``(low, high, closing)`` tuples.

    Scanning ``prices`` from any anchor in ``[low, high]`` ends with the anchor ``closing``. Anchors
    outside every range trigger no move. All scans advance together and merge when they trigger on
    the same trade, so the cost stays close to that of a single scan.
    """
    low, high = _FULL_ANCHOR_RANGE
    scans: list[tuple[int, list[tuple[int, int]]]] = []
    numerator = threshold.numerator
    denominator = threshold.denominator
    for price in prices:
        # Anchors in [deadband_low, deadband_high] are too close to this price to trigger a move.
        deadband_low = price * denominator // (denominator + numerator) + 1
        deadband_high = (price * denominator - 1) // (denominator - numerator)
        triggered_groups = []
        if low <= high and low < deadband_low:
            triggered_groups.append([(low, min(high, deadband_low - 1))])
            low = deadband_low
        if low <= high and high > deadband_high:
            triggered_groups.append([(max(low, deadband_high + 1), high)])
            high = deadband_high
        while scans and scans[0][0] < deadband_low:
            triggered_groups.append(scans.pop(0)[1])
        while scans and scans[-1][0] > deadband_high:
            triggered_groups.append(scans.pop()[1])
        if triggered_groups:
            *smaller_groups, opening_ranges = sorted(triggered_groups, key=len)
            opening_ranges.extend(
                bounds for group in smaller_groups for bounds in group
            )
            insort(scans, (price, opening_ranges), key=itemgetter(0))

    transitions: list[tuple[int, int, int]] = []
    for start, end, closing_anchor in sorted(
        (*bounds, anchor)
        for anchor, opening_ranges in scans
        for bounds in opening_ranges
    ):
        if transitions and transitions[-1][1:] == (start - 1, closing_anchor):
            start = transitions.pop()[0]
        transitions.append((start, end, closing_anchor))
    return transitions
