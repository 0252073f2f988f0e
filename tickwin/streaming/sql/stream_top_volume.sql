-- uses: live_by_tick_time, window_totals
SELECT window_start, symbol, volume AS abs_volume FROM volume_leaders WHERE volume_rule = 'absolute'
