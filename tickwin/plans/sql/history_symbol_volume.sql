-- uses: complete_by_tick_time, window_totals
SELECT window_start, symbol, tick_count, abs_volume, lone_signed_volume FROM tumbling
