-- uses: sound_by_tick_time, window_totals
SELECT here.window_start, here.symbol, here.abs_volume,
       avg(earlier.abs_volume) AS usual_volume,
       here.abs_volume / usual_volume AS ratio
FROM tumbling here
JOIN tumbling earlier
  ON earlier.symbol = here.symbol
 AND earlier.window_start >= here.window_start - INTERVAL 60 MINUTE
 AND earlier.window_start < here.window_start
GROUP BY here.window_start, here.symbol, here.abs_volume
HAVING count(*) >= 3 AND usual_volume > 0 AND round(ratio, 9) > 3
