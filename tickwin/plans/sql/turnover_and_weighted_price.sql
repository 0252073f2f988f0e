-- uses: sound_by_tick_time, window_totals
SELECT window_start, symbol, abs_volume, turnover,
       turnover / nullif(abs_volume, 0) AS weighted_close,
       turnover / nullif(sum(turnover) OVER (PARTITION BY window_start), 0) AS turnover_share
FROM sliding
