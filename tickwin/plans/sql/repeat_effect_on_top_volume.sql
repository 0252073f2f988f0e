-- uses: recorded_ticks
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, ts ORDER BY received_at DESC, tick_id DESC) = 1 AS is_clean
    FROM sound_ticks
),
totals AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, symbol,
           count(*) AS raw_count, count(*) FILTER (is_clean) AS clean_count,
           sum(abs(volume)) AS raw, sum(abs(volume)) FILTER (is_clean) AS clean
    FROM marked
    GROUP BY ALL
)
SELECT window_start,
       sum(raw_count)::BIGINT AS raw_ticks, sum(clean_count)::BIGINT AS clean_ticks,
       sum(raw) AS raw_volume, sum(clean) AS clean_volume,
       last(symbol ORDER BY round(raw, 6), symbol) AS raw_symbol,
       last(symbol ORDER BY round(clean, 6), symbol) AS clean_symbol
FROM totals
GROUP BY window_start
