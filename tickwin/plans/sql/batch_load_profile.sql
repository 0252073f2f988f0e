WITH records AS (
    SELECT *, date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS batch_start
    FROM topic_records
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY topic, batch_start, partition_id) AS in_partition,
           count(record_key) OVER (PARTITION BY topic, batch_start, record_key) AS with_key
    FROM records
),
minutes AS (
    SELECT topic,
           unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 1 MINUTE))
               AS batch_start
    FROM records
    GROUP BY topic
)
SELECT topic, batch_start,
       count(record_offset) AS record_count,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT partition_id) AS partition_count,
       coalesce(max(in_partition), 0) AS top_partition_records,
       coalesce(max(with_key), 0) AS top_key_records
FROM minutes LEFT JOIN counted USING (topic, batch_start)
GROUP BY ALL
