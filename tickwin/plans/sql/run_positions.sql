offsets AS (
    SELECT run.*, partition_id, log_start,
           (SELECT next_offset FROM offset_commits saved
            WHERE saved.group_name = run.group_name AND saved.topic = run.topic
              AND saved.partition_id = log.partition_id AND committed_at <= started_at
            ORDER BY committed_at DESC, next_offset DESC
            LIMIT 1) AS saved_offset,
           (SELECT max(record_offset) + 1 FROM topic_records earlier
            WHERE earlier.topic = run.topic AND earlier.partition_id = log.partition_id
              AND arrived_at < started_at) AS log_end
    FROM app_runs run
    JOIN (SELECT topic, partition_id, min(record_offset) AS log_start
          FROM topic_records GROUP BY ALL) log USING (topic)
),
positions AS (
    SELECT *, coalesce(saved_offset >= log_start, false) AS resumes,
           coalesce(log_end, log_start) AS latest_offset
    FROM offsets
)
