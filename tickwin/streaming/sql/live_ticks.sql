-- uses: topic_payloads, decoded_payloads
live_records AS (
    SELECT * FROM decoded WHERE topic = 'ticks.live'
),
live_ticks AS (
    SELECT partition_id, record_offset, arrived_at, symbol, time_text, ts,
           open, high, low, close, volume
    FROM live_records
    WHERE reason IS NULL
),
timely_ticks AS (
    SELECT * FROM live_ticks
    WHERE ts BETWEEN arrived_at - INTERVAL 10 MINUTE AND arrived_at + INTERVAL 10 MINUTE
)
