-- uses: run_positions
WITH seen AS (
    SELECT *, CASE WHEN resumes THEN saved_offset ELSE latest_offset END AS start_offset,
           record_offset >= start_offset
               AND (stopped_at IS NULL OR arrived_at < stopped_at) AS is_read
    FROM positions JOIN topic_records USING (topic, partition_id)
)
SELECT run_id, partition_id,
       CASE WHEN resumes THEN 'committed' ELSE 'latest' END AS start_from, start_offset,
       count(*) FILTER (is_read) AS records_read,
       count(*) FILTER (is_read AND arrived_at < started_at) AS backlog
FROM seen
GROUP BY ALL
