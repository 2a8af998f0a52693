"""Summary statistics that avoid shuffling raw ticks, mostly via fixed-size sketches, plus stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.hashing import row_hash
from tickloom.functions.predicates import all_not_null, is_two_sided_quote
from tickloom.functions.prices import percent_to_fraction, spread_bps
from tickloom.schema import RECORD_KEY, SYMBOL_DAY_KEY, TICK_KEY

# Limits a quantile's rank error to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_REGISTER_BITS = 15


def estimate_spread_quantiles(
    quotes_df: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate spread percentiles per exchange and day. Rows with a null ``trade_dt`` cover all days."""
    estimates = F.percentile_approx(
        "spread", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        quotes_df.filter(is_two_sided_quote() & all_not_null("trade_dt", "exchange"))
        .withColumn("spread", spread_bps())
        .groupingSets([["exchange", "trade_dt"], ["exchange"]], "exchange", "trade_dt")
        .agg(
            F.count("*").alias("quotes"),
            *(
                estimates[index].alias(f"p{percent}_bps")
                for index, percent in enumerate(percents)
            ),
        )
    )


def estimate_distinct_counts(records_df: DataFrame) -> DataFrame:
    """Estimate distinct record and symbol counts per exchange and day. Rollup totals merge the daily sketches."""
    sketch_inputs = {
        "records": row_hash(*RECORD_KEY),
        "symbols": F.when(all_not_null("symbol"), row_hash("symbol")),
    }
    return (
        records_df.filter(all_not_null("trade_dt", "exchange"))
        .groupBy("exchange", "trade_dt")
        .agg(
            F.count("*").alias("received"),
            *(
                F.hll_sketch_agg(value, _HLL_REGISTER_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .rollup("exchange", "trade_dt")
        .agg(
            F.sum("received").alias("received"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_heavy_hitters(ticks_df: DataFrame, min_percent: float = 2) -> DataFrame:
    """Return the symbols that account for at least ``min_percent`` of all ticks.

    Counts are exact because map-side aggregation makes them no more expensive than a sketch.
    """
    min_share = percent_to_fraction(min_percent)
    counts_df = ticks_df.filter(all_not_null("symbol")).groupBy("symbol").count()
    rollup_df = counts_df.rollup("symbol").agg(F.sum("count").alias("ticks"))
    # The grand total sorts first, and at most 1 / min_share symbols can reach the threshold.
    candidates_df = rollup_df.orderBy(F.desc("ticks")).limit(1 + int(1 / min_share))
    return candidates_df.withColumn(
        "total_ticks", F.max("ticks").over(Window.partitionBy())
    ).filter(
        all_not_null("symbol")
        & (
            F.col("ticks") * min_share.denominator
            >= F.col("total_ticks") * min_share.numerator
        )
    )


def sample_per_symbol(
    quotes_df: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct quotes per day and symbol, adding the ``population`` size.

    The quotes with the smallest hashes are selected, so the sample does not depend on row order.
    Each task emits only its ``sample_size`` smallest per day and symbol.
    """
    columns = (*TICK_KEY, "bid_pr", "ask_pr")
    distinct_df = (
        quotes_df.filter(all_not_null(*SYMBOL_DAY_KEY)).select(*columns).distinct()
    )
    sample_hash = row_hash(*columns, seed=seed)
    row_number = F.row_number().over(
        Window.partitionBy(*SYMBOL_DAY_KEY).orderBy(sample_hash, *columns)
    )
    sample_df = distinct_df.withColumn("place", row_number).filter(
        F.col("place") <= sample_size
    )
    populations_df = distinct_df.groupBy(*SYMBOL_DAY_KEY).agg(
        F.count("*").alias("population")
    )
    return sample_df.join(populations_df, list(SYMBOL_DAY_KEY)).select(
        *columns, "population"
    )
