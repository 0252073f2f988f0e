-- uses: live_by_tick_time, window_totals
SELECT * FROM profit_leaders
