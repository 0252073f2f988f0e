-- uses: recorded_ticks
SELECT symbol, ts, tick_id, received_at, open, high, low, close, volume,
       count(DISTINCT tick_id) OVER (PARTITION BY symbol, ts) AS versions
FROM complete_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, tick_id DESC) = 1
