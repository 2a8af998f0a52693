"""Closing trades, prior closes and price movements relative to the prior close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.predicates import (
    has_session_and_time,
    all_positive,
    all_not_null,
    is_priced_trade,
)
from tickloom.functions.prices import ratio_sort_key, to_price_units
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.operators.timeline import Timeline
from tickloom.schema import (
    ACTION_COLUMNS,
    LISTING_KEY,
    QUOTE,
    SESSION_KEY,
    TRADE,
    TRADE_ORDER,
)

# Maximum age of a prior close. Seven days cover weekends and holidays; one allows only the previous calendar day.
LOOKBACK_DAYS = 7


def session_closes(trades: DataFrame) -> DataFrame:
    """Return one row per session with its last trade's time, sequence number and price, even if the price is invalid."""
    closes = (
        trades.filter(has_session_and_time())
        .groupBy(*SESSION_KEY)
        .agg(F.max(F.struct(*TRADE_ORDER)).alias("last"))
    )
    return closes.select(*SESSION_KEY, "last.*").toDF(
        *SESSION_KEY, "close_tm", "close_seq_nb", "close_pr"
    )


def last_trades(trades: DataFrame) -> DataFrame:
    """Return all trades tied for the latest event time in their session."""
    last_times = (
        trades.filter(has_session_and_time())
        .groupBy(*SESSION_KEY)
        .agg(F.max("event_tm").alias("event_tm"))
    )
    return LookupTable(last_times, last_times.columns).join(trades, "semi")


def mark_close(closing_trades: DataFrame) -> DataFrame:
    """Flag each session's last trade with ``is_close``. Only one row is flagged, even among exact duplicates."""
    with_sort_key = closing_trades.withColumn(
        "trade", F.struct(*TRADE_ORDER, "trade_size")
    )
    numbered = (
        Timeline.measure(with_sort_key, SESSION_KEY, "trade")
        .reversed()
        .numbered(with_sort_key, "place")
    )
    return numbered.select(
        *SESSION_KEY, "trade.*", (F.col("place") == 1).alias("is_close")
    )


def prior_closes(trades: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return each session's prior close, if any: ``close_dt``, ``close_tm``, ``close_seq_nb`` and ``close_pr``."""
    return forward_fill_closes(session_closes(trades), lookback_days)


def forward_fill_closes(
    closes: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Forward-fill ``session_closes`` from the next day through the next close date, for at most ``lookback_days``."""
    next_close_date = F.lead("close_dt").over(
        Window.partitionBy(*LISTING_KEY).orderBy("close_dt")
    )
    fill_dates = F.sequence(F.date_add("close_dt", 1), "last_served")
    return (
        closes.withColumnRenamed("trade_dt", "close_dt")
        .withColumn(
            "last_served",
            F.least(next_close_date, F.date_add("close_dt", lookback_days)),
        )
        .select(
            F.explode(fill_dates).alias("trade_dt"),
            *LISTING_KEY,
            "close_dt",
            *closes.drop(*SESSION_KEY).columns,
        )
    )


def join_prior_close(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the ``close_pr`` of each quote's session, or null if there is none."""
    return LookupTable(closes.select(*SESSION_KEY, "close_pr"), SESSION_KEY).join(
        quotes, "left"
    )


def with_adjustment_factor(
    closes: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Add ``adj_factor`` to ``prior_closes``: the product of split and dividend factors since the close, or 1.

    Corporate actions are deduplicated, and those without a positive factor are ignored.
    """
    valid_actions = (
        corporate_actions.filter(all_positive("price_factor"))
        .select(*ACTION_COLUMNS)
        .distinct()
    )
    daily_factors = valid_actions.groupBy("symbol", "effective_dt").agg(
        F.product("price_factor").alias("factor")
    )
    exploded_closes = closes.withColumn(
        "effective_dt", F.explode(F.sequence(F.date_add("close_dt", 1), "trade_dt"))
    )
    factors_by_close = exploded_closes.join(
        daily_factors, ["symbol", "effective_dt"], "left"
    ).groupBy(*closes.columns)
    return factors_by_close.agg(
        F.coalesce(F.product("factor"), F.lit(1.0)).alias("adj_factor")
    )


def with_adjusted_movement(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Add each quote's adjusted close (0 if missing) and bid/ask movements, using ``with_adjustment_factor`` output."""
    joined = LookupTable(
        closes.select(*SESSION_KEY, "close_dt", "close_pr", "adj_factor"), SESSION_KEY
    ).join(quotes, "left")
    adj_close = F.col("close_pr") * F.col("adj_factor")
    return joined.fillna({"close_pr": 0.0, "adj_factor": 1.0}).withColumns(
        {
            "adj_close_pr": adj_close,
            "bid_pr_mv": F.col("bid_pr") - adj_close,
            "ask_pr_mv": F.col("ask_pr") - adj_close,
        }
    )


def with_price_movement(
    quotes: DataFrame, missing_close: float | None = 0.0
) -> DataFrame:
    """Add ``bid_pr_mv`` and ``ask_pr_mv``, the prices minus ``close_pr``. A null close becomes ``missing_close``."""
    close = F.coalesce("close_pr", F.lit(missing_close).cast("double"))
    return quotes.withColumns(
        {
            "close_pr": close,
            "bid_pr_mv": F.col("bid_pr") - close,
            "ask_pr_mv": F.col("ask_pr") - close,
        }
    )


def with_percent_movement(quotes: DataFrame) -> DataFrame:
    """Add ``bid_mv_pct`` and ``ask_mv_pct``, the movements as a percentage of the close (null unless it is positive)."""
    close = F.when(F.col("close_pr") > 0, F.col("close_pr"))
    return quotes.withColumns(
        {
            f"{side}_mv_pct": 100 * F.col(f"{side}_pr_mv") / close
            for side in ("bid", "ask")
        }
    )


def biggest_movers(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers by close-to-close percentage change, per day and exchange."""
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("trade_dt")
    within_lookback = (
        F.datediff("trade_dt", F.lag("trade_dt").over(listing_window)) <= LOOKBACK_DAYS
    )
    change = to_price_units("close_pr") - to_price_units("prior_close_pr")
    prior_close = to_price_units("prior_close_pr")
    group_key = ("trade_dt", "exchange", "direction")
    rank_window = Window.partitionBy(*group_key).orderBy(
        ratio_sort_key(F.abs(change), prior_close).desc(), "symbol"
    )
    return (
        session_closes(trades.filter(is_priced_trade()))
        .withColumn(
            "prior_close_pr",
            F.when(within_lookback, F.lag("close_pr").over(listing_window)),
        )
        .filter(change != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            *group_key,
            "place",
            "symbol",
            "prior_close_pr",
            "close_pr",
            (100 * change / prior_close).alias("change_pct"),
        )
    )


def find_affected_days(
    late_records: DataFrame, trades: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Find the loaded days affected by ``late_records``, either directly or through a prior close.

    ``close_affected`` flags days on which a quoted listing's previous trading day, within the
    lookback period, received a late trade. Records for days that are not loaded are ignored.
    """
    tagged = union_ticks(
        late_records.select(*SESSION_KEY, F.col("rec_type").alias("late")),
        trades.select(*SESSION_KEY, F.lit(TRADE).alias("stored")),
        quotes.select(*SESSION_KEY, F.lit(QUOTE).alias("stored")),
    ).filter(all_not_null("trade_dt"))
    loaded_days = tagged.filter(all_not_null("stored")).select("trade_dt").distinct()
    session_counts = tagged.groupBy(*SESSION_KEY).agg(
        F.count_if(F.col("late") == TRADE).alias("late_trades"),
        F.count_if(F.col("late") == QUOTE).alias("late_quotes"),
        F.count_if(F.col("stored") == TRADE).alias("trades"),
        F.count_if(F.col("stored") == QUOTE).alias("quotes"),
    )
    prior_days_window = (
        Window.partitionBy(*LISTING_KEY)
        .orderBy("trade_dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_late_trade_date = F.max(
        F.when(F.col("late_trades") > 0, F.col("trade_dt"))
    ).over(prior_days_window)
    last_trade_date = F.max(F.when(F.col("trades") > 0, F.col("trade_dt"))).over(
        prior_days_window
    )
    affects_prior_close = last_late_trade_date >= F.greatest(
        last_trade_date, F.date_sub("trade_dt", LOOKBACK_DAYS)
    )
    return (
        session_counts.join(loaded_days, "trade_dt", "semi")
        .withColumn(
            "close_affected",
            all_not_null(*LISTING_KEY) & (F.col("quotes") > 0) & affects_prior_close,
        )
        .groupBy("trade_dt")
        .agg(
            F.sum("late_trades").alias("late_trades"),
            F.sum("late_quotes").alias("late_quotes"),
            (F.count_if("close_affected") > 0).alias("close_affected"),
        )
        .filter(
            (F.col("late_trades") + F.col("late_quotes") > 0) | F.col("close_affected")
        )
    )
