-- uses: recorded_ticks
WITH closes AS (
    SELECT DISTINCT tick_id, symbol, received_at, close,
           time_bucket(INTERVAL 5 MINUTE, received_at) AS mark
    FROM recorded_ticks
    WHERE symbol IS NOT NULL AND isfinite(close) AND close > 0
),
baselines AS (
    SELECT symbol, mark + to_minutes(ahead) AS window_end, avg(close) AS baseline
    FROM (SELECT *, unnest([5, 10]) AS ahead FROM closes)
    GROUP BY ALL
)
SELECT tick_id, closes.symbol, received_at, close, baseline, close / baseline - 1 AS deviation
FROM closes JOIN baselines ON closes.symbol = baselines.symbol AND mark = window_end
WHERE round(abs(deviation), 9) > 0.01
