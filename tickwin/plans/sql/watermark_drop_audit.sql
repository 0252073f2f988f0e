-- uses: recorded_ticks
WITH used AS (
    SELECT ts, date_trunc('minute', received_at) AS batch
    FROM recorded_ticks
    WHERE ts <= received_at + INTERVAL 10 MINUTE
),
batches AS (
    SELECT batch, max(max(ts)) OVER (
        ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM used
    GROUP BY batch
),
windowed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start, newest
    FROM used JOIN batches USING (batch)
),
judged AS (
    SELECT *, window_start + INTERVAL 10 MINUTE <= newest - to_minutes(delay_minutes) AS is_lost
    FROM (SELECT *, unnest([0, 2, 10, 60]) AS delay_minutes FROM windowed)
)
SELECT delay_minutes, window_start,
       count(*) FILTER (is_lost IS NOT TRUE) AS counted, count(*) FILTER (is_lost) AS dropped
FROM judged
GROUP BY ALL
