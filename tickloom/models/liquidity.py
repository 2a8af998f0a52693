"""Cluster symbols into liquidity tiers by quote count, spread and depth."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.predicates import all_positive, all_not_null
from tickloom.functions.prices import spread_bps
from tickloom.session import materialize, run_concurrently

_MEASURES = ("quotes", "spread_bps", "depth")
# A log-scale standard deviation below this is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def assign_liquidity_tiers(
    quotes: DataFrame, num_tiers: int = 4, min_quotes: int = 20, restarts: int = 8
) -> DataFrame:
    """Return each symbol's quote count, mean spread, mean depth and ``tier``, where tier 1 is the most quoted.

    Runs k-means on the standardized, log-transformed metrics with several seeds and keeps the lowest-cost model,
    because a single run often converges to a poor local optimum.
    """
    is_valid = (
        all_not_null("symbol")
        & all_positive("bid_pr", "bid_size", "ask_size")
        & (F.col("bid_pr") < F.col("ask_pr"))
    )
    symbol_stats = materialize(
        quotes.filter(is_valid)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("quotes"),
            F.avg(spread_bps()).alias("spread_bps"),
            F.avg(F.col("bid_size").cast("bigint") + F.col("ask_size")).alias("depth"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .sortWithinPartitions("symbol")
    )
    log_stats = symbol_stats.agg(
        *(F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name))) for name in _MEASURES)
    ).first()
    if log_stats[0][0] is None:
        return symbol_stats.withColumn("tier", F.lit(1))
    z_scores = [
        (F.log(name) - mean) / stddev if stddev > _EPSILON else F.lit(0.0)
        for name, (mean, stddev) in zip(_MEASURES, log_stats)
    ]
    features_df = symbol_stats.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_tiers, seed=seed, predictionCol="cluster").fit(features_df)

    best_model = min(
        run_concurrently(quotes.sparkSession, fit, range(restarts)),
        key=lambda m: m.summary.trainingCost,
    )
    clustered = best_model.transform(features_df)
    cluster_stats = (
        clustered.groupBy("cluster").agg(F.avg("quotes").alias("quotes")).collect()
    )
    ranked_clusters = [
        row["cluster"]
        for row in sorted(
            cluster_stats, key=lambda row: (-row["quotes"], row["cluster"])
        )
    ]
    tier = F.array_position(F.lit(ranked_clusters), F.col("cluster")).cast("int")
    return clustered.select(*symbol_stats.columns, tier.alias("tier"))
