-- uses: complete_by_tick_time, window_totals
SELECT window_start, symbol, sum_open, sum_close, profit FROM sliding
