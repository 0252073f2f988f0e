-- uses: recorded_ticks
WITH settings AS (
    SELECT *, unnest([10, 60, 240, 1440]) AS size_minutes, unnest([5, 5, 15, 60]) AS slide_minutes
    FROM sound_ticks
),
totals AS (
    SELECT size_minutes, slide_minutes,
           time_bucket(to_minutes(slide_minutes), ts) - to_minutes(back) AS window_start,
           symbol, round(sum(close) - sum(open), 6) AS profit, count(*) AS tick_count
    FROM (SELECT *, unnest(range(0, size_minutes, slide_minutes)) AS back FROM settings)
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY row_number() OVER (
    PARTITION BY size_minutes, window_start ORDER BY profit DESC, symbol DESC) = 1
