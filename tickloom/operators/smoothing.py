"""Exponential moving average (EMA), computed in closed form so that no task has to scan a whole session."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.records import union_ticks
from tickloom.operators.tape import trade_sequence
from tickloom.schema import SESSION_KEY, build_schema_ddl
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Block size is capped so that powers of the decay stay above this value and do not underflow.
_MIN_DECAY_FACTOR = 1e-250


def exponential_moving_average(
    trades_df: DataFrame, weight: float = 0.1, max_block_size: int = 4096
) -> DataFrame:
    """Compute ``ema_pr`` per session and trade time with smoothing factor ``weight``, starting from the first price.

    The recurrence unrolls to a running sum of prices scaled by powers of the decay. Trades are numbered
    and summed in blocks of at most ``max_block_size``. A block's closing EMA is an affine function of its
    opening EMA, so composing these functions gives the opening EMA of every block.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {weight}")
    decay = 1 - weight
    block_size = min(max_block_size, int(math.log(_MIN_DECAY_FACTOR, decay)))

    timeline, sequence_df = trade_sequence(trades_df)
    trade_index = F.col("number") - 1
    price = F.col("trade.trade_pr")
    position = F.col("place")
    terms_df = timeline.reusable(timeline.numbered(sequence_df, "number")).select(
        *SESSION_KEY,
        "trade.event_tm",
        F.floor(trade_index / block_size).alias("block"),
        (trade_index % block_size + 1).alias("place"),
        price.alias("price"),
        F.when(trade_index == 0, price).otherwise(weight * price).alias("term"),
    )
    running_window = (
        Window.partitionBy(*SESSION_KEY, "block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ema = F.sum(F.col("term") / F.pow(decay, position)).over(running_window) * F.pow(
        decay, position
    )
    clamped_ema = F.least(
        F.greatest(ema, F.min("price").over(running_window)),
        F.max("price").over(running_window),
    )
    return (
        union_ticks(terms_df, _block_initial_terms(terms_df, decay, block_size))
        .withColumn("ema_pr", clamped_ema)
        .filter(position > 0)
        .groupBy(*SESSION_KEY, "event_tm")
        .agg(F.max_by("ema_pr", F.col("block") * block_size + position).alias("ema_pr"))
    )


def _block_initial_terms(
    terms_df: DataFrame, decay: float, block_size: int
) -> DataFrame:
    """Return the opening EMA of each block that follows a full block, as a term with ``place`` 0."""

    def compute_closing_emas(blocks: pa.Table) -> pa.Table:
        blocks, closing_emas = blocks.sort_by("block"), [0.0]
        for weighted_sum, low, high in zip(
            *(blocks[name].to_pylist() for name in ("gain", "low", "high"))
        ):
            opening_ema = closing_emas[-1]
            closing_emas.append(
                min(
                    max(
                        opening_ema * decay**block_size + weighted_sum,
                        min(low, opening_ema or low),
                    ),
                    max(high, opening_ema),
                )
            )
        return blocks.select([*SESSION_KEY, "block"]).append_column(
            "price", pa.array(closing_emas[1:])
        )

    weighted_sum = F.sum(F.col("term") * F.pow(decay, block_size - F.col("place")))
    block_stats_df = terms_df.groupBy(*SESSION_KEY, "block").agg(
        weighted_sum, F.min("price"), F.max("price"), F.count("*")
    )
    block_stats_df = block_stats_df.toDF(
        *SESSION_KEY, "block", "gain", "low", "high", "trades"
    ).filter(F.col("trades") == block_size)
    closing_emas_df = block_stats_df.groupBy(*SESSION_KEY).applyInArrow(
        compute_closing_emas,
        f"{build_schema_ddl(SESSION_KEY)}, block bigint, price double",
    )
    return closing_emas_df.withColumns(
        {"block": F.col("block") + 1, "place": F.lit(0), "term": F.col("price")}
    )
