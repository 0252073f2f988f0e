-- uses: live_ticks
SELECT symbol, ts, arrived_at, open, high, low, close, volume,
       count(*) OVER (PARTITION BY symbol) AS tick_count
FROM live_ticks
WHERE symbol IS NOT NULL AND ts <= arrived_at + INTERVAL 10 MINUTE
  AND isfinite(open) AND isfinite(close) AND isfinite(volume)
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY ts DESC, arrived_at DESC, partition_id DESC, record_offset DESC) = 1
