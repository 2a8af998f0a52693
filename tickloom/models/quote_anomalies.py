"""Detect anomalous quotes using per-symbol robust z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.predicates import (
    all_positive,
    all_not_null,
    is_priced_trade,
    is_two_sided_quote,
)
from tickloom.functions.prices import spread_bps
from tickloom.operators.enrichment import with_trade_indicators
from tickloom.operators.spreading import LookupTable
from tickloom.schema import QUOTE_VALUE_COLUMNS, TICK_KEY
from tickloom.session import materialize

_FEATURES = ("spread", "bid_size", "ask_size", "price")
# These quantiles correspond to z-scores of -1, 0 and +1 in a normal distribution.
_QUANTILES = (0.1587, 0.5, 0.8413)
# Features are log-scaled. This floor prevents flagging a change of a few percent in an otherwise constant feature.
_MIN_DEVIATION = 0.25
# Prior strength: the market-wide standard deviation has the same weight as this many of a symbol's quotes.
_PRIOR_QUOTES = 20


def score_quotes(
    quotes: DataFrame, trades: DataFrame, review_threshold: float = 5
) -> DataFrame:
    """Return every quote with an anomaly ``score``, its most anomalous feature (``reason``) and a ``review`` flag.

    The features are spread, bid size, ask size and distance from recent trade prices. Their center
    and scale are estimated per symbol from quantiles, which are robust to outliers. The score is
    the largest absolute robust z-score. A quote that fails a validation rule is scored on its
    remaining non-null features, or scores zero if there are none.
    """
    prices = trades.filter(is_priced_trade()).select(*TICK_KEY, "trade_pr")
    quotes = quotes.select(*TICK_KEY, *QUOTE_VALUE_COLUMNS)
    mid = F.when(is_two_sided_quote(), (F.col("bid_pr") + F.col("ask_pr")) / 2)
    # Use the smaller distance so that neither a trend nor one bad trade causes false positives on later quotes.
    distance = F.least(
        *(
            F.abs(F.log(mid / F.col(name)))
            for name in ("last_trade_pr", "last_mov_avg_pr")
        )
    )
    features = {
        "spread": F.when(is_two_sided_quote(), F.log1p(spread_bps())),
        "bid_size": F.when(all_positive("bid_size"), F.log("bid_size")),
        "ask_size": F.when(all_positive("ask_size"), F.log("ask_size")),
        "price": F.log1p(1_000 * distance),
    }
    columns = (
        *quotes.columns,
        *(features[name].alias(f"{name}_trait") for name in _FEATURES),
    )
    features_df = materialize(with_trade_indicators(quotes, prices).select(*columns))
    with_profiles = LookupTable(_build_symbol_profiles(features_df), ["symbol"]).join(
        features_df, "left"
    )

    def score_feature(name: str) -> Column:
        z_score = F.abs(F.col(f"{name}_trait") - F.col(f"{name}_usual")) / F.col(
            f"{name}_deviation"
        )
        return F.when(
            z_score.isNotNull(),
            F.struct(z_score.alias("score"), F.lit(name).alias("reason")),
        )

    top_feature = F.greatest(*map(score_feature, _FEATURES))
    score = F.coalesce(top_feature["score"], F.lit(0.0))
    return with_profiles.select(
        *quotes.columns,
        score.alias("score"),
        top_feature["reason"].alias("reason"),
        (score > review_threshold).alias("review"),
    )


def _build_symbol_profiles(features_df: DataFrame) -> DataFrame:
    """Estimate each feature's median and robust standard deviation per symbol.

    The standard deviation is shrunk towards the market-wide value, which dominates for thinly quoted symbols.
    """
    aggregates = []
    for name in _FEATURES:
        quantiles = F.percentile_approx(f"{name}_trait", _QUANTILES, 1_000)
        aggregates += [
            quantiles[1].alias(f"{name}_usual"),
            ((quantiles[2] - quantiles[0]) / 2).alias(f"{name}_deviation"),
            F.count(f"{name}_trait").alias(f"{name}_seen"),
        ]
    symbol_stats = materialize(
        features_df.filter(all_not_null("symbol")).groupBy("symbol").agg(*aggregates)
    )

    def estimate_market_stddev(name: str) -> Column:
        return F.try_divide(
            F.sum(F.col(f"{name}_deviation") * F.col(f"{name}_seen")),
            F.sum(f"{name}_seen"),
        )

    priors = dict(
        zip(
            _FEATURES, symbol_stats.agg(*map(estimate_market_stddev, _FEATURES)).first()
        )
    )

    def shrink_stddev(name: str) -> Column:
        count = F.col(f"{name}_seen")
        stddev = (
            count * F.col(f"{name}_deviation") + _PRIOR_QUOTES * (priors[name] or 0.0)
        ) / (count + _PRIOR_QUOTES)
        return F.greatest(stddev, F.lit(_MIN_DEVIATION)).alias(f"{name}_deviation")

    return symbol_stats.select(
        "symbol",
        *(f"{name}_usual" for name in _FEATURES),
        *map(shrink_stddev, _FEATURES),
    )
