SELECT topic, partition_id,
       lag(record_offset) OVER log + 1 AS first_missing,
       record_offset - first_missing AS missing_count,
       make_timestamp(epoch_us(lag(arrived_at) OVER log)) AS before_at,
       make_timestamp(epoch_us(arrived_at)) AS after_at
FROM topic_records
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
