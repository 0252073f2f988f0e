-- uses: recorded_ticks
SELECT candle_minutes, time_bucket(to_minutes(candle_minutes), ts) AS candle_start, symbol,
       first(t.open ORDER BY ts, received_at, tick_id) AS open,
       max(greatest(t.open, t.close, CASE WHEN isfinite(t.high) THEN t.high END)) AS high,
       min(least(t.open, t.close, CASE WHEN isfinite(t.low) THEN t.low END)) AS low,
       last(t.close ORDER BY ts, received_at, tick_id) AS close,
       sum(abs(volume)) AS abs_volume,
       count(*) AS tick_count
FROM (SELECT *, unnest([10, 60, 1440]) AS candle_minutes FROM sound_ticks) t
GROUP BY ALL
