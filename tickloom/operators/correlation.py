"""Find symbols with correlated returns.

Each pair is correlated over only the half-hour periods both symbols have, so no index or sketch can
prune pairs exactly. The correlation matrix is therefore computed as a block matrix product: symbols
are hashed into blocks, and each task multiplies two blocks (a tile) in memory. Rows are emitted only
for pairs that meet the threshold, and a task processes the history a few days at a time, so its
memory usage is independent of both the number of symbols and the length of the history.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HALF_HOUR,
    trade_date_timestamp,
    time_buckets_between,
)
from tickloom.functions.predicates import all_not_null
from tickloom.operators.components import connected_components, local_components
from tickloom.operators.moments import Moments
from tickloom.session import materialize, register_pickle_by_value
from tickloom.settings import get_shuffle_partitions

register_pickle_by_value(__name__)
register_pickle_by_value(Moments.__module__)

# A task holds about 30 symbol-by-symbol matrices (100 MB in total), plus a few days of returns.
SYMBOLS_PER_BLOCK = math.isqrt(100 * 2**20 // (30 * 8))
_DAYS_PER_CHUNK = 16


class _TileEdges(NamedTuple):
    """A tile's sorted ``symbols`` and its correlated pairs as indices into them, lower index first."""

    symbols: pa.Array
    one: np.ndarray
    other: np.ndarray
    common: np.ndarray
    correlation: np.ndarray


def correlated_pairs(
    returns: DataFrame,
    min_common: int = 12,
    threshold: float = 0.6,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return symbol pairs with at least ``min_common`` shared half hours and a correlation of at least ``threshold``."""

    def build_pair_columns(edges: _TileEdges) -> dict:
        symbol_columns = {
            "symbol_a": edges.symbols.take(edges.one),
            "symbol_b": edges.symbols.take(edges.other),
        }
        return {
            **symbol_columns,
            "common": edges.common,
            "correlation": edges.correlation,
        }

    schema = "symbol_a string, symbol_b string, common bigint, correlation double"
    return _map_tiles(
        _build_return_series(returns),
        min_common,
        threshold,
        block_size,
        build_pair_columns,
        schema,
    )


def correlated_groups(
    returns: DataFrame,
    min_common: int = 20,
    threshold: float = 0.6,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Label each symbol with the minimum symbol and size of its connected component in the correlation graph."""

    def build_spanning_edges(edges: _TileEdges) -> dict:
        roots = local_components(len(edges.symbols), edges.one, edges.other)
        return {"node": edges.symbols, "root": edges.symbols.take(roots)}

    series = _build_return_series(returns)
    edges = _map_tiles(
        series,
        min_common,
        threshold,
        block_size,
        build_spanning_edges,
        "node string, root string",
    )
    roots = connected_components(edges)
    members = (
        series.select("symbol")
        .distinct()
        .join(roots.toDF("symbol", "root"), "symbol", "left")
    )
    members = members.select(
        "symbol", F.coalesce("root", "symbol").alias("group_symbol")
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _build_return_series(returns: DataFrame) -> DataFrame:
    """Collect ``(period, log_return)`` structs into ``points``, with one row per symbol and ``chunk`` of days."""
    half_hour = time_buckets_between(
        trade_date_timestamp(timedelta(0)), F.col("slot"), HALF_HOUR
    )
    day = F.unix_date("trade_dt")
    point = F.when(
        all_not_null("log_return"),
        F.struct((day * F.lit(2**32) + half_hour).alias("period"), "log_return"),
    )
    chunks = returns.groupBy("symbol", F.floor(day / _DAYS_PER_CHUNK).alias("chunk"))
    return materialize(chunks.agg(F.collect_list(point).alias("points")))


def _map_tiles(
    series: DataFrame,
    min_common: int,
    threshold: float,
    block_size: int,
    build_output: Callable[[_TileEdges], dict],
    schema: str,
) -> DataFrame:
    """Apply ``build_output`` to the edges of each tile (a pair of symbol blocks) in the upper triangle."""
    symbols = (
        series.groupBy("symbol")
        .agg(F.sum(F.size("points")).alias("returns"))
        .filter(f"returns >= {min_common}")
    )
    num_blocks = max(1, math.ceil(symbols.count() / block_size))
    block_id = F.pmod(F.hash("symbol"), F.lit(num_blocks)).alias("block")
    block_symbols = symbols.groupBy(block_id).agg(
        F.sort_array(F.collect_list("symbol")).alias("symbols")
    )
    chunks = series.groupBy(block_id, "chunk").agg(
        F.collect_list(F.struct("symbol", "points")).alias("series")
    )

    def correlate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (left, right), tile_rows in groupby(rows, lambda row: row["tile"].as_py()):
            if edges := _compute_tile_edges(
                tile_rows, left == right, min_common, threshold
            ):
                yield pa.record_batch(build_output(edges))

    return (
        chunks.join(block_symbols, "block")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
        .repartition(
            min(
                num_blocks * (num_blocks + 1) // 2,
                get_shuffle_partitions(series.sparkSession),
            ),
            "tile",
        )
        .sortWithinPartitions("tile", "chunk", "block")
        .mapInArrow(correlate_partition, schema)
    )


def _compute_tile_edges(
    rows: Iterable[pa.StructScalar],
    is_diagonal: bool,
    min_common: int,
    threshold: float,
) -> _TileEdges | None:
    """Accumulate moments over a tile's chunks and return its correlated pairs.

    Each chunk has one row per block. Returns None if the blocks have no chunk in common.
    """
    moments = None
    for _, chunk_rows in groupby(rows, lambda row: row["chunk"].as_py()):
        blocks = list(chunk_rows)
        if is_diagonal or len(blocks) == 2:
            block_symbols = [block["symbols"].values for block in blocks]
            chunk_moments = Moments.of(*_iter_return_matrices(blocks[0], blocks[-1]))
            moments = moments.merge(chunk_moments) if moments else chunk_moments
    if moments is None:
        return None

    correlation = moments.correlation()
    is_edge = (moments.common >= min_common) & (correlation >= threshold)
    left, right = np.nonzero(np.triu(is_edge, k=1) if is_diagonal else is_edge)
    symbols = pa.concat_arrays(block_symbols).sort()
    symbol_indices = [pc.index_in(names, symbols).to_numpy() for names in block_symbols]
    src, dst = np.sort([symbol_indices[0][left], symbol_indices[-1][right]], axis=0)
    return _TileEdges(
        symbols,
        src,
        dst,
        moments.common[left, right].astype(np.int64),
        correlation[left, right],
    )


def _iter_return_matrices(*blocks: pa.StructScalar) -> Iterator[np.ndarray]:
    """Yield each block's returns for one chunk as a symbol-by-period matrix, with NaN for missing values."""
    points_by_block = [block["series"].values.field("points") for block in blocks]
    periods = pc.unique(
        pa.concat_arrays(
            [points.flatten().field("period") for points in points_by_block]
        )
    )
    for block, points in zip(blocks, points_by_block):
        symbols = block["symbols"].values
        # Symbols with too few returns are not in the block's list. Map them to an extra last row, dropped below.
        row_indices = pc.index_in(
            block["series"].values.field("symbol"), symbols
        ).fill_null(len(symbols))
        period, log_return = points.flatten().flatten()
        matrix = np.full((len(symbols) + 1, len(periods)), np.nan)
        matrix[
            np.repeat(row_indices, points.value_lengths()), pc.index_in(period, periods)
        ] = log_return
        yield matrix[:-1]
