-- uses: recorded_ticks
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, symbol,
       count(*) AS tick_count, sum(close) / 10 AS avg_close,
       round(sum(close) - sum(open), 6) AS profit, sum(abs(volume)) AS abs_volume,
       max(received_at) AS last_received_at
FROM (SELECT *, unnest([0, 5]) AS back FROM sound_ticks)
GROUP BY ALL
