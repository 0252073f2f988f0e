-- uses: recorded_ticks
SELECT received_at::DATE AS received_date, symbol,
       count(*) AS row_count,
       count(*) - count(DISTINCT tick_id) AS repeated_rows,
       count(*) FILTER (ts IS NULL) AS no_time,
       count(*) FILTER (open IS NULL OR close IS NULL OR volume IS NULL) AS incomplete,
       count(*) FILTER (
           len([x FOR x IN [open, high, low, close, volume] IF NOT isfinite(x)]) > 0) AS not_finite,
       count(*) FILTER (list_min(prices) <= 0) AS non_positive,
       count(*) FILTER (
           len(prices) = 4 AND (high < list_max(prices) OR low > list_min(prices))) AS broken_range,
       count(*) FILTER (isfinite(volume) AND volume < 0) AS negative_volume
FROM (SELECT *, [x FOR x IN [open, high, low, close] IF isfinite(x)] AS prices FROM recorded_ticks)
GROUP BY ALL
