"""Live views maintained by streaming aggregations, which partially aggregate hot symbols before the shuffle.

State grows with the number of sessions and time buckets, not ticks. Each batch publishes only the rows it updated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import slot_start
from tickloom.functions.predicates import (
    has_session_and_time,
    all_positive,
    all_not_null,
)
from tickloom.functions.prices import (
    exceeds_percent,
    mean_price,
    to_decimal_units,
    to_price_units,
)
from tickloom.operators.bars import activity_aggregates, sessionize_bursts
from tickloom.operators.records import union_ticks
from tickloom.operators.spreading import LookupTable
from tickloom.schema import (
    LISTING_KEY,
    QUOTE_ORDER,
    SESSION_KEY,
    TRADE_ORDER,
    build_schema_ddl,
)
from tickloom.streaming.job import DailyStateJob, StreamJob
from tickloom.streaming.logs import KeyedLog


class MovingAverageStream(DailyStateJob):
    """Maintains each session's average trade price over 30-minute windows that slide every five minutes."""

    @property
    def _averages(self) -> KeyedLog:
        schema = f"{build_schema_ddl(SESSION_KEY)}, window_end timestamp_ntz, trades bigint, mov_avg_pr double"
        return KeyedLog(
            self.spark,
            f"{self.folder}/moving_averages",
            schema,
            (*SESSION_KEY, "window_end"),
        )

    def start(self, trades: DataFrame) -> StreamingQuery:
        """Start updating the windows affected by each batch of ``trades``."""
        avg_price = mean_price(
            F.sum(to_decimal_units(to_price_units("trade_pr"))), F.count("*")
        )
        group_by = (*SESSION_KEY, F.window("event_tm", "30 minutes", "5 minutes"))
        aggregates = (F.count("*").alias("trades"), avg_price.alias("mov_avg_pr"))
        return self._aggregate(
            trades.filter(has_session_and_time() & all_not_null("trade_pr")),
            group_by,
            aggregates,
            self._publish,
        )

    def _publish(self, averages: DataFrame, batch_id: int) -> None:
        self._averages.write(
            averages.withColumn("window_end", F.col("window.end")), batch_id
        )

    def result(self) -> DataFrame:
        """Return the current average for each window with at least one trade."""
        return self._averages.current().drop("batch_id")


class TickerBoardStream(StreamJob):
    """Maintains the latest priced trade and the latest quote for each listing."""

    @property
    def _board(self) -> KeyedLog:
        schema = (
            f"{build_schema_ddl(LISTING_KEY)}, last_trade_tm timestamp_ntz, last_trade_pr double, "
            "quote_tm timestamp_ntz, bid_pr double, ask_pr double"
        )
        return KeyedLog(self.spark, f"{self.folder}/board", schema, LISTING_KEY)

    def start(self, trades: DataFrame, quotes: DataFrame) -> StreamingQuery:
        """Start updating the board from both streams. Out-of-order ticks never overwrite newer values."""
        ticks = union_ticks(
            trades.filter(all_not_null("trade_pr")).withColumn(
                "trade", F.struct("trade_dt", *TRADE_ORDER)
            ),
            quotes.withColumn("quote", F.struct("trade_dt", *QUOTE_ORDER)),
        )
        latest_trade = F.max("trade")
        latest_quote = F.max("quote")
        ticks_by_listing = ticks.filter(has_session_and_time()).groupBy(*LISTING_KEY)
        board = ticks_by_listing.agg(
            latest_trade["event_tm"].alias("last_trade_tm"),
            latest_trade["trade_pr"].alias("last_trade_pr"),
            latest_quote["event_tm"].alias("quote_tm"),
            latest_quote["bid_pr"].alias("bid_pr"),
            latest_quote["ask_pr"].alias("ask_pr"),
        )
        return self._for_each_batch(board, self._board.write, "update")

    def result(self) -> DataFrame:
        """Return the ticker board as of the latest batch."""
        return self._board.current().drop("batch_id")


class MovementAlertStream(DailyStateJob):
    """Alerts when a session's bid is more than ``threshold_pct`` percent above the prior close, or its ask that far below."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        closes: DataFrame,
        threshold_pct: float = 5,
        interval: str | None = None,
        state_days: int | None = None,
    ):
        super().__init__(spark, folder, interval, state_days)
        self._closes = LookupTable(
            closes.filter(all_positive("close_pr")).select(*SESSION_KEY, "close_pr"),
            SESSION_KEY,
        )
        self._percent = threshold_pct
        schema = (
            f"{build_schema_ddl(SESSION_KEY)}, direction string, close_pr double, "
            "quotes bigint, first_tm timestamp_ntz, last_tm timestamp_ntz"
        )
        self._alerts = KeyedLog(
            spark, f"{folder}/alerts", schema, (*SESSION_KEY, "direction")
        )

    def start(self, quotes: DataFrame) -> StreamingQuery:
        """Start creating or updating alerts from each batch of ``quotes``."""
        prior_close = to_price_units("close_pr")
        event_time = F.col("event_tm")
        is_up = exceeds_percent(
            to_price_units("bid_pr") - prior_close, prior_close, self._percent
        )
        is_down = all_positive("ask_pr") & exceeds_percent(
            prior_close - to_price_units("ask_pr"), prior_close, self._percent
        )
        breaches = (
            self._closes.join(quotes.filter(has_session_and_time()))
            .filter(is_up | is_down)
            .withColumn(
                "direction",
                F.explode(F.array(F.when(is_up, "up"), F.when(is_down, "down"))),
            )
            .filter(all_not_null("direction"))
        )
        aggregates = (
            F.count("*").alias("quotes"),
            F.min(event_time).alias("first_tm"),
            F.max(event_time).alias("last_tm"),
        )
        return self._aggregate(
            breaches,
            (*SESSION_KEY, "direction", "close_pr"),
            aggregates,
            self._alerts.write,
        )

    def result(self) -> DataFrame:
        """Return one alert per session and direction, with the count and time range of the breaching quotes."""
        return self._alerts.current().drop("batch_id")


class TradingBurstStream(DailyStateJob):
    """Sessionizes trades into bursts separated by gaps of more than five minutes.

    Spark's session windows would require a watermark and send a high-volume session to a single task.
    Instead, the state holds one summary per five-minute slot, and each batch recomputes the bursts of
    its affected sessions from those summaries. A late trade can therefore merge two published bursts.
    """

    _MAX_PAUSE = timedelta(minutes=5)
    _SCHEMA = f"{build_schema_ddl(SESSION_KEY)}, first_tm timestamp_ntz, last_tm timestamp_ntz, trades bigint, volume bigint"

    @property
    def _bursts(self) -> KeyedLog:
        return KeyedLog(self.spark, f"{self.folder}/bursts", self._SCHEMA, SESSION_KEY)

    def start(self, trades: DataFrame) -> StreamingQuery:
        """Start updating the bursts from each batch of ``trades``."""
        slot = slot_start(F.col("event_tm"), self._MAX_PAUSE).alias("slot")
        return self._aggregate(
            trades.filter(has_session_and_time()),
            (*SESSION_KEY, slot),
            activity_aggregates(),
            self._publish,
        )

    def _publish(self, updated_slots: DataFrame, batch_id: int) -> None:
        slot_log = KeyedLog(
            self.spark,
            f"{self.folder}/slots",
            f"{self._SCHEMA}, slot timestamp_ntz",
            (*SESSION_KEY, "slot"),
        )
        slot_log.write(updated_slots, batch_id)
        latest_batch_id = F.max("batch_id").over(Window.partitionBy(*SESSION_KEY))
        current_slots = slot_log.current(slot_log.days_of(batch_id)).withColumn(
            "last_change", latest_batch_id
        )
        self._bursts.write(
            sessionize_bursts(
                current_slots.filter(F.col("last_change") == batch_id), self._MAX_PAUSE
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per burst."""
        return self._bursts.current().drop("batch_id")
