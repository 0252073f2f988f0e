-- uses: recorded_ticks
SELECT symbol, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT symbol, received_at FROM recorded_ticks WHERE symbol IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM recorded_ticks))
        > silent_from + INTERVAL 10 MINUTE
