-- uses: replayed_by_tick_time, window_totals
SELECT 'moving_average' AS analysis, window_start, symbol, round(sum_close / 10, 6) AS metric
FROM sliding
UNION ALL
SELECT 'top_profit', window_start, symbol, profit FROM profit_leaders
UNION ALL
SELECT 'top_volume', window_start, symbol, volume FROM volume_leaders WHERE volume_rule = 'absolute'
