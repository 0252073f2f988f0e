-- uses: recorded_ticks
means AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(ahead) AS crossed_at,
           avg(close) FILTER (ahead <= 10) AS fast_mean, avg(close) AS slow_mean
    FROM (SELECT *, unnest(generate_series(5, 60, 5)) AS ahead FROM sound_ticks)
    GROUP BY ALL
),
signals AS (
    SELECT symbol, crossed_at,
           CASE WHEN fast_mean > slow_mean THEN 'up' ELSE 'down' END AS direction,
           fast_mean, slow_mean
    FROM means
    WHERE abs(fast_mean - slow_mean) > 1e-9 * slow_mean
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY crossed_at)
)
