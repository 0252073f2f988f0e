-- uses: minute_closes
WITH grid AS (
    SELECT symbol, minute_start + to_minutes(age) AS grid_minute,
           arg_min(close, age) AS close, min(age) > 0 AS filled
    FROM (SELECT *, unnest(generate_series(0, 30)) AS age FROM minute_closes)
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 5 MINUTE, grid_minute) - to_minutes(back) AS window_start, symbol,
       sum(close) / 10 AS avg_close, (count(*) FILTER (filled))::INT AS filled_minutes
FROM (SELECT *, unnest([0, 5]) AS back FROM grid)
GROUP BY ALL
HAVING count(*) = 10
