"""Registry of built-in queries over the stored tables, each a function of ``(spark, data_dir)``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwin.plans import (
    backfill,
    bad_prints,
    comovement,
    coverage,
    forecasts,
    history,
    indicators,
    leaders,
    market,
    payloads,
    quality,
    runs,
    segments,
    sketches,
    swings,
    topic,
    trading,
)
from tickwin.streaming import (
    alerts,
    heavy_symbols,
    intake,
    reports,
    takeover,
    tick_time,
    upserts,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        reports.live_market_report,
        reports.live_moving_average,
        reports.live_top_profit,
        reports.live_top_volume,
        reports.live_tick_preview,
        reports.broker_wall_clock_report,
        takeover.consumer_group_takeover,
        intake.decode_topic_ticks,
        intake.quarantine_bad_records,
        tick_time.stream_moving_average,
        tick_time.stream_top_profit,
        tick_time.stream_top_volume,
        tick_time.stream_dedup_ticks,
        upserts.stream_window_upsert,
        upserts.stream_latest_quotes,
        upserts.history_to_live_handover,
        alerts.stream_silence_alerts,
        alerts.stream_price_deviation_alerts,
        heavy_symbols.approx_heavy_volume_symbols,
        history.history_moving_average,
        history.history_symbol_profit,
        history.history_symbol_volume,
        history.history_top_profit,
        history.history_top_volume,
        history.window_size_sweep,
        market.market_window_summary,
        market.top_movers_board,
        market.price_candles,
        market.turnover_and_weighted_price,
        leaders.daily_leader_tally,
        leaders.profit_leader_streaks,
        leaders.leader_next_window_gain,
        indicators.moving_average_crossovers,
        indicators.gap_filled_moving_average,
        indicators.moving_average_bands,
        indicators.volume_spikes,
        indicators.exponential_moving_average,
        indicators.clipped_average_close,
        swings.daily_best_gain_and_drawdown,
        trading.crossover_backtest,
        trading.daily_risk_report,
        comovement.correlated_symbol_pairs,
        comovement.comoving_symbol_groups,
        quality.bar_quality_audit,
        quality.arrival_vs_event_winners,
        quality.repeat_effect_on_top_volume,
        quality.watermark_drop_audit,
        coverage.recorder_outages,
        coverage.history_topic_reconciliation,
        payloads.strict_decode_gate,
        payloads.payload_field_drift,
        topic.batch_load_profile,
        topic.consumer_group_lag,
        topic.offset_gap_audit,
        runs.resume_from_committed_offsets,
        runs.restarted_runs_moving_average,
        runs.restart_delivery_audit,
        runs.recomputed_market_report,
        backfill.replay_backfill_report,
        backfill.compact_tick_history,
        backfill.merge_replay_into_history,
        backfill.restate_windows_after_replay,
        backfill.export_wire_records,
        sketches.approx_arrival_delay_quantiles,
        sketches.approx_active_symbols,
        sketches.approx_close_quantiles,
        forecasts.learn_next_window_volume,
        forecasts.learn_profit_direction,
        forecasts.next_window_outlook,
        segments.learn_symbol_segments,
        bad_prints.learn_bad_print_scores,
        bad_prints.screened_top_profit,
    )
}
