-- uses: live_ticks
SELECT partition_id, record_offset, arrived_at, symbol, ts, open, close, volume
FROM timely_ticks
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts, open, close, volume
    ORDER BY arrived_at, partition_id, record_offset) = 1
