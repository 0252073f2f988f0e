-- uses: live_by_tick_time, window_totals
SELECT window_start, symbol, tick_count, sum_close / 10 AS avg_close FROM sliding
