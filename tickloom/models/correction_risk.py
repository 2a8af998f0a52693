"""Predict which newly reported records will be corrected."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MARKET_CLOSE,
    MARKET_OPEN,
    micros_between,
    trade_date_timestamp,
)
from tickloom.functions.predicates import all_positive, all_not_null
from tickloom.models.classifier import train_and_score
from tickloom.operators.asof import asof_fill
from tickloom.operators.corrections import first_and_last_versions
from tickloom.operators.spreading import LookupTable
from tickloom.schema import (
    QUOTE_VALUE_COLUMNS,
    RECORD_KEY,
    SYMBOL_DAY_KEY,
    TRADE_VALUE_COLUMNS,
)
from tickloom.session import materialize

# A feed is one exchange's trades or quotes. Its correction rate is smoothed with a pseudo-count at the global rate.
_FEED_KEY = ("exchange", "rec_type")
_PRIOR_RECORDS = 20


def predict_corrections(records: DataFrame, first_scored_day: date) -> DataFrame:
    """Return each scored record's ``corrected`` label and its predicted ``risk`` as of its first arrival.

    Features use only the record's first version and the first versions of records that arrived earlier.
    ``records`` must contain every version of each key.
    """
    price = F.coalesce("trade_pr", (F.col("bid_pr") + F.col("ask_pr")) / 2)
    originals = materialize(
        first_and_last_versions(records.filter(all_not_null(*RECORD_KEY, "arrival_tm")))
        .select(*RECORD_KEY, "first.*", "corrected")
        .withColumn("price", F.when(price > 0, price))
    )
    examples = asof_fill(
        originals,
        originals,
        {"earlier_price": F.col("price")},
        SYMBOL_DAY_KEY,
        ("arrival_tm", "price"),
        allow_exact=False,
    )
    examples = LookupTable(
        _feed_log_odds_ratios(originals.filter(F.col("trade_dt") < first_scored_day)),
        _FEED_KEY,
    ).join(examples, "left")
    features = _report_features() | {"feed_log_odds": F.col("feed_log_odds")}
    return train_and_score(
        examples, RECORD_KEY, features, "corrected", first_scored_day, "risk"
    )


def _report_features() -> dict[str, Column]:
    abs_log_return = F.abs(F.log(F.col("price") / F.col("earlier_price")))
    size = F.coalesce("trade_size", "bid_size")
    delay_micros = micros_between(F.col("event_tm"), F.col("arrival_tm"))
    return {
        "log_size": F.log1p(F.greatest(size, F.lit(0))),
        "log_delay": F.log1p(F.greatest(delay_micros, F.lit(0)) / 1e6),
        "off_hours": ~F.col("event_tm").between(
            trade_date_timestamp(MARKET_OPEN), trade_date_timestamp(MARKET_CLOSE)
        ),
        "unusable_value": ~F.coalesce(
            all_positive(*TRADE_VALUE_COLUMNS) | all_positive(*QUOTE_VALUE_COLUMNS),
            F.lit(False),
        ),
        "crossed": F.col("bid_pr") > F.col("ask_pr"),
        "odd_lot": size % 100 != 0,
        **{
            f"jump_over_{bps}_bps": abs_log_return > bps / 10_000
            for bps in (10, 20, 40, 80, 300)
        },
    }


def _feed_log_odds_ratios(train_df: DataFrame) -> DataFrame:
    """Compute each feed's smoothed log odds ratio of a correction, relative to all feeds."""
    corrected_count = F.count_if("corrected")
    record_count = F.count("*")
    global_rate = train_df.agg((corrected_count + 1) / (record_count + 2)).first()[0]
    rate = (corrected_count + _PRIOR_RECORDS * global_rate) / (
        record_count + _PRIOR_RECORDS
    )
    return train_df.groupBy(*_FEED_KEY).agg(
        F.log(rate / (1 - rate) * (1 - global_rate) / global_rate).alias(
            "feed_log_odds"
        )
    )
