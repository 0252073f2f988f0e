-- uses: live_ticks
SELECT partition_id, record_offset, arrived_at, reason, record_value
FROM live_records
WHERE reason IS NOT NULL
