-- uses: complete_by_tick_time, window_totals
SELECT window_start, symbol, tick_count, sum_close,
       sum_close / 10 AS avg_close, sum_close / tick_count AS mean_close
FROM sliding
