-- uses: recorded_ticks
WITH RECURSIVE passes AS (
    SELECT date_trunc('hour', ts) AS hour_start, symbol, count(*) AS tick_count,
           avg(close) AS raw_mean, list(close) AS kept, 0 AS pass
    FROM sound_ticks
    GROUP BY 1, 2
    UNION ALL
    SELECT hour_start, symbol, tick_count, raw_mean, inliers, pass + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - centre) <= 3 * deviation + 1e-9 * centre] AS inliers
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS deviation FROM passes))
    WHERE len(kept) >= 2 AND len(inliers) < len(kept)
)
SELECT hour_start, symbol, tick_count, raw_mean,
       len(kept) AS kept_count, list_avg(kept) AS clipped_mean, pass AS rounds
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY hour_start, symbol)
