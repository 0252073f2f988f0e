-- Ten-minute totals of `timed`, which the including file defines with a column `clock`.
sliding AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, clock) - to_minutes(back) AS window_start, symbol,
           count(*) AS tick_count,
           sum(open) AS sum_open,
           sum(close) AS sum_close,
           round(sum(close) - sum(open), 6) + 0 AS profit,
           sum(abs(volume)) AS abs_volume,
           CASE WHEN count(*) = 1 THEN sum(volume) ELSE sum(abs(volume)) END AS lone_signed_volume,
           sum(close * abs(volume)) AS turnover
    FROM (SELECT *, unnest([0, 5]) AS back FROM timed)
    GROUP BY ALL
),
tumbling AS (
    SELECT * FROM sliding WHERE minute(window_start) % 10 = 0
),
profit_leaders AS (
    SELECT window_start, symbol, profit FROM sliding
    WHERE NOT isnan(profit)
    QUALIFY row_number() OVER (
        PARTITION BY window_start ORDER BY profit DESC, symbol DESC NULLS LAST) = 1
),
volume_leaders AS (
    SELECT * FROM (
        SELECT unnest(['absolute', 'lone_signed']) AS volume_rule, window_start, symbol,
               round(unnest([abs_volume, lone_signed_volume]), 6) + 0 AS volume
        FROM tumbling)
    WHERE NOT isnan(volume)
    QUALIFY row_number() OVER (
        PARTITION BY volume_rule, window_start ORDER BY volume DESC, symbol DESC NULLS LAST) = 1
)
