payloads AS (
    SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           record_value, record_value IS NULL AS is_absent, try(decode(record_value)) AS payload
    FROM topic_records
)
