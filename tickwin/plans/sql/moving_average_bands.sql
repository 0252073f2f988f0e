-- uses: minute_closes
SELECT symbol, minute_start, close,
       avg(close) OVER ten - 2 * stddev_pop(close) OVER ten AS lower_band,
       avg(close) OVER ten AS mid_band,
       avg(close) OVER ten + 2 * stddev_pop(close) OVER ten AS upper_band
FROM minute_closes
WINDOW ten AS (PARTITION BY symbol ORDER BY minute_start ROWS 9 PRECEDING)
QUALIFY count(*) OVER ten = 10
