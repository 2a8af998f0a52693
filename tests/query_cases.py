"""Map every query that can be expressed in SQL to its reference SQL."""

from tickloom.queries import (
    analytical,
    analytical_sql,
    estimates,
    estimates_sql,
    landing,
    landing_sql,
    loading,
    loading_sql,
    market,
    market_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    trading,
    trading_sql,
)

REFERENCE_SQL_BY_QUERY = {
    landing.ingest_csv: landing_sql.TYPED_CSV_LINES,
    landing.ingest_json: landing_sql.TYPED_JSON_LINES,
    landing.ingest_new_files: landing_sql.FILE_LEDGER,
    landing.landing_scan: landing_sql.SELECTED_LINES,
    landing.reject_report: landing_sql.REJECTS_BY_DELIVERY,
    landing.load_reconciliation: landing_sql.LINE_OUTCOMES,
    landing.json_key_profile: landing_sql.JSON_KEYS_BY_EXCHANGE,
    landing.duplicate_deliveries: landing_sql.DUPLICATE_FILES,
    loading.eod_load: loading_sql.LATEST_RECORDS,
    loading.eod_load_keep_ties: loading_sql.LATEST_RECORDS_WITH_TIES,
    loading.eod_load_at_cutoff: loading_sql.RECORDS_AT_CUTOFF,
    loading.eod_merge: loading_sql.MERGED_RECORDS,
    loading.day_reload: loading_sql.TRADES_AFTER_RELOAD,
    loading.quote_table_by_day: loading_sql.QUOTE_CONTROL_TOTALS,
    loading.affected_days: loading_sql.AFFECTED_DAYS,
    loading.daily_run: loading_sql.ANALYTICS_OF_LANDED_LINES,
    loading.daily_run_restart: loading_sql.CONTROL_TOTALS,
    loading.scheduled_publish: loading_sql.PUBLISHED_BY_RUN,
    analytical.analytical_load: analytical_sql.ANALYTICS_OF_RUN_DAY,
    analytical.analytical_backfill: analytical_sql.ANALYTICS_OF_ALL_DAYS,
    analytical.analytical_restatement: analytical_sql.RESTATED_QUOTES,
    analytical.legacy_analytical_load: analytical_sql.LEGACY_ANALYTICS,
    analytical.legacy_rule_impact: analytical_sql.RULE_CHANGES,
    analytical.trade_moving_avg: analytical_sql.MOVING_AVERAGES,
    analytical.legacy_moving_avg: analytical_sql.LEGACY_MOVING_AVERAGES,
    analytical.closing_trades: analytical_sql.CLOSING_TRADES,
    analytical.prior_close_trading: analytical_sql.TRADING_DAY_CLOSES,
    analytical.prior_close_calendar: analytical_sql.CALENDAR_DAY_CLOSES,
    analytical.quote_movement: analytical_sql.QUOTE_MOVEMENTS,
    analytical.split_adjusted_movement: analytical_sql.ADJUSTED_MOVEMENTS,
    analytical.quote_last_trade_strict: analytical_sql.PREVIOUS_TRADES,
    analytical.quote_next_trade: analytical_sql.NEXT_TRADES,
    analytical.quote_last_trade_any_exchange: analytical_sql.CONSOLIDATED_TRADES,
    analytical.moving_avg_at_quote: analytical_sql.AVERAGES_AT_QUOTES,
    quality.accepted_counts: quality_sql.ACCEPTED_SUMMARY,
    quality.day_preview: quality_sql.FIRST_TRADES,
    quality.correction_history: quality_sql.VERSION_HISTORY,
    quality.correction_impact: quality_sql.CORRECTION_TOTALS,
    quality.format_reconciliation: quality_sql.FORMAT_MISMATCHES,
    quality.arrival_delay_profile: quality_sql.ARRIVAL_DELAYS,
    quality.sequence_gaps: quality_sql.SEQUENCE_GAPS,
    quality.daily_table_audit: quality_sql.QUALITY_ISSUES,
    quality.price_spikes: quality_sql.PRICE_SPIKES,
    quality.bad_tick_clipping: quality_sql.CLIPPED_RANGES,
    quality.feed_silences: quality_sql.FEED_OUTAGES,
    quality.symbol_absences: quality_sql.SYMBOL_GAPS,
    quality.symbol_misspellings: quality_sql.SYMBOL_VARIANTS,
    quality.indicator_coverage: quality_sql.INDICATOR_GAPS,
    trading.daily_summary: trading_sql.SESSION_BARS,
    trading.top_movers: trading_sql.BIGGEST_MOVERS,
    trading.gap_filled_bars: trading_sql.REGULAR_HOURS_BARS,
    trading.moving_vwap_range: trading_sql.MOVING_RANGES,
    trading.moving_avg_crossovers: trading_sql.CROSSOVERS,
    trading.intraday_risk: trading_sql.SESSION_RISK,
    trading.volume_rollup: trading_sql.VOLUME_ROLLUP,
    trading.trade_ema: trading_sql.EXPONENTIAL_AVERAGES,
    trading.price_move_events: trading_sql.SIGNIFICANT_MOVES,
    trading.market_breadth: trading_sql.BREADTH,
    trading.trend_backtest: trading_sql.ROUND_TRIPS,
    market.tick_tape: market_sql.TICK_TAPE,
    market.trade_side: market_sql.TRADE_SIDES,
    market.execution_cost: market_sql.EXECUTION_COSTS,
    market.time_weighted_spread: market_sql.TIME_WEIGHTED_SPREADS,
    market.best_bid_offer: market_sql.BEST_QUOTES,
    market.trade_throughs: market_sql.TRADE_THROUGHS,
    market.return_correlation: market_sql.CORRELATED_PAIRS,
    market.comovement_groups: market_sql.CORRELATED_GROUPS,
    market.market_beta: market_sql.MARKET_BETAS,
    streams.stream_ingest: streams_sql.INGESTED_LINES,
    streams.stream_eod_upsert: streams_sql.UPSERTED_RECORDS,
    streams.stream_drop_resends: streams_sql.DISTINCT_VERSIONS,
    streams.stream_minute_bars: streams_sql.MINUTE_BARS,
    streams.stream_moving_avg: streams_sql.WINDOW_AVERAGES,
    streams.stream_trading_bursts: streams_sql.TRADING_BURSTS,
    streams.stream_ticker_board: streams_sql.TICKER_BOARD,
    streams.stream_movement_alerts: streams_sql.MOVEMENT_ALERTS,
    streams.stream_quote_analytics: streams_sql.ANALYTICS_OF_STREAMED_QUOTES,
    estimates.approx_hot_symbols: estimates_sql.HEAVY_SYMBOLS,
}
