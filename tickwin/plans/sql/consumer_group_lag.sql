WITH last_commits AS (
    SELECT *,
           time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(committed_at))) AS window_start
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_id, window_start
        ORDER BY committed_at DESC, next_offset DESC) = 1
),
lags AS (
    SELECT group_name, topic, window_start,
           greatest(max(record_offset) + 1 - next_offset, 0) AS behind
    FROM last_commits JOIN topic_records USING (topic, partition_id)
    WHERE arrived_at <= committed_at
    GROUP BY group_name, topic, window_start, partition_id, next_offset
)
SELECT group_name, topic, window_start,
       count(*) AS partition_count, sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag
FROM lags
GROUP BY ALL
