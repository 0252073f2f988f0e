-- uses: run_positions
WITH counted AS (
    SELECT group_name, topic, partition_id, record_offset,
           make_timestamp(epoch_us(arrived_at)) AS arrival,
           count(*) FILTER (
               record_offset >= CASE WHEN resumes THEN saved_offset ELSE latest_offset END
               AND (stopped_at IS NULL OR arrived_at < stopped_at)) AS times_read
    FROM positions JOIN topic_records USING (topic, partition_id)
    GROUP BY ALL
),
judged AS (
    SELECT *, row_number() OVER (log ORDER BY record_offset) - row_number() OVER (
               PARTITION BY group_name, topic, partition_id, times_read ORDER BY record_offset
           ) AS stretch
    FROM counted
    WINDOW log AS (PARTITION BY group_name, topic, partition_id)
    QUALIFY record_offset BETWEEN min(record_offset) FILTER (times_read > 0) OVER log
                              AND max(record_offset) FILTER (times_read > 0) OVER log
)
SELECT group_name, topic, partition_id,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset, times_read,
       count(*) AS record_count, min(arrival) AS first_arrived_at, max(arrival) AS last_arrived_at
FROM judged
WHERE times_read <> 1
GROUP BY group_name, topic, partition_id, times_read, stretch
