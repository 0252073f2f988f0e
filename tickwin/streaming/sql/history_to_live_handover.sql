-- uses: recorded_ticks, live_ticks
WITH joined AS (
    SELECT symbol, ts, close, true AS is_history FROM finite_ticks
    UNION ALL
    SELECT symbol, ts, close, false
    FROM timely_ticks ANTI JOIN finite_ticks USING (symbol, ts)
    WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close) AND isfinite(volume)
)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, symbol,
       count(*) FILTER (is_history) AS history_ticks,
       count(*) FILTER (NOT is_history) AS live_ticks,
       sum(close) / 10 AS avg_close
FROM (SELECT *, unnest([0, 5]) AS back FROM joined)
GROUP BY ALL
