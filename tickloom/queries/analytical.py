"""Queries for the analytical table and its individual indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.predicates import all_not_null
from tickloom.operators.closes import (
    with_adjustment_factor,
    with_adjusted_movement,
    join_prior_close,
    last_trades,
    mark_close,
    with_percent_movement,
    with_price_movement,
    prior_closes,
)
from tickloom.operators.enrichment import (
    legacy_quote_analytics,
    quote_analytics,
    compare_legacy_rules,
    with_consolidated_trade,
    with_next_trade,
    with_previous_trade,
)
from tickloom.operators.moving import moving_average, moving_average_at
from tickloom.plans.analytical import (
    MOVING_AVERAGE_TABLE,
    load_analytical_day,
    lookback_days,
    rebuild_analytics,
    restate_analytics,
)
from tickloom.plans.eod import import_ticks, load_records
from tickloom.schema import QUOTE, RECORD_KEY, SESSION_KEY, TICK_KEY, TRADE
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    repartition_for_write,
    build_date_filter,
    count_rows_by_date,
)
from tickloom.sources.tick_data import TickData, open_tick_data

RUN_DAY = date(2020, 8, 6)


def analytical_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Run the daily load: enrich the quotes for ``day`` with last trade price, moving average and prior-close movement."""
    data = open_tick_data(spark, data_dir)
    store = Store.scratch(spark)
    trades = data.trades().filter(build_date_filter({day, *lookback_days([day])}))
    quotes = data.quotes().filter(build_date_filter([day]))
    import_ticks(store, {TRADE: trades, QUOTE: quotes})
    load_analytical_day(store, day)
    return store.analytical.read([day])


def analytical_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical table for the whole loaded history in one pass."""
    data = open_tick_data(spark, data_dir)
    return _round_trip_analytical_table(
        quote_analytics(data.quotes(), data.trades()), data
    )


def analytical_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics, restate them with the accepted trades, and return the quotes whose indicators changed."""
    data = open_tick_data(spark, data_dir)
    store = Store.scratch(spark)
    load_records(store, data.ticks())
    rebuild_analytics(store, store.quotes.days())
    return restate_analytics(store, data.accepted_records())


def legacy_analytical_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Build the analytical table using the legacy rules, for migration checks."""
    data = open_tick_data(spark, data_dir)
    return _round_trip_analytical_table(
        legacy_quote_analytics(data.quotes(), data.trades(), day), data
    )


def legacy_rule_impact(
    spark: SparkSession, data_dir: str, day: date = RUN_DAY
) -> DataFrame:
    """Count the analytical rows per exchange that differ between legacy and current rules, for migration sign-off."""
    data = open_tick_data(spark, data_dir)
    return compare_legacy_rules(data.quotes(), data.trades(), day)


def trade_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every trade with its 30-minute moving average price as a catalog table."""
    trades = open_tick_data(spark, data_dir).trades().select(*RECORD_KEY, "trade_pr")
    return Store.scratch(spark).publish(moving_average(trades), MOVING_AVERAGE_TABLE)


def legacy_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade with the legacy moving average: a 12-hour window at one-second resolution."""
    trades = open_tick_data(spark, data_dir).trades().select(*RECORD_KEY, "trade_pr")
    return moving_average(trades, minutes=12 * 60, resolution="seconds")


def closing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trades at each session's last trade timestamp as a catalog table, flagging the closing trade."""
    return Store.scratch(spark).publish(
        mark_close(last_trades(open_tick_data(spark, data_dir).trades())),
        "closing_trades",
    )


def prior_close_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior close for every quoted session, skipping weekends and days without trades."""
    data = open_tick_data(spark, data_dir)
    closes = prior_closes(data.trades())
    return (
        _quoted_sessions(data)
        .join(closes, list(SESSION_KEY), "left")
        .drop("close_tm", "close_seq_nb")
    )


def prior_close_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous calendar day's close for the quoted sessions that have one."""
    data = open_tick_data(spark, data_dir)
    closes = prior_closes(data.trades(), lookback_days=1)
    return (
        _quoted_sessions(data)
        .join(closes, list(SESSION_KEY))
        .drop("close_dt", "close_seq_nb")
    )


def quote_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's bid and ask movement from the prior close, or null if there is no prior close."""
    quotes, trades = _read_quotes_and_trades(spark, data_dir)
    movements = with_price_movement(
        join_prior_close(quotes, prior_closes(trades)), missing_close=None
    )
    return with_percent_movement(movements)


def split_adjusted_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's bid and ask movement from the split- and dividend-adjusted prior close."""
    quotes, trades = _read_quotes_and_trades(spark, data_dir)
    actions = open_tick_data(spark, data_dir).corporate_actions()
    return with_adjusted_movement(
        quotes, with_adjustment_factor(prior_closes(trades), actions)
    )


def quote_last_trade_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the last trade strictly before it, to avoid leakage from simultaneous trades."""
    return with_previous_trade(*_read_quotes_and_trades(spark, data_dir))


def quote_next_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to the first trade at or after it."""
    return with_next_trade(*_read_quotes_and_trades(spark, data_dir))


def quote_last_trade_any_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each quote to its symbol's latest trade on any exchange, if that trade is at most 30 minutes old."""
    return with_consolidated_trade(*_read_quotes_and_trades(spark, data_dir))


def moving_avg_at_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-minute average trade price at each quote time, rather than forward-filling from the last trade."""
    return moving_average_at(*_read_quotes_and_trades(spark, data_dir))


def _round_trip_analytical_table(rows: DataFrame, data: TickData) -> DataFrame:
    table = Store.scratch(rows.sparkSession).analytical
    table.replace_days(repartition_for_write(rows, count_rows_by_date(data.quotes())))
    return table.read()


def _read_quotes_and_trades(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = open_tick_data(spark, data_dir)
    return data.quotes().select(*TICK_KEY, "bid_pr", "ask_pr"), data.trades()


def _quoted_sessions(data: TickData) -> DataFrame:
    return (
        data.quotes().filter(all_not_null(*SESSION_KEY)).select(*SESSION_KEY).distinct()
    )
