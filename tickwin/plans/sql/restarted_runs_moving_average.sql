-- uses: run_positions, topic_payloads, decoded_payloads
WITH runs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(started_at)) AS started_at,
                      make_timestamp(epoch_us(stopped_at)) AS stopped_at)
    FROM positions
),
reported AS (
    SELECT run_id, stopped_at, symbol, close,
           time_bucket(
               INTERVAL 5 MINUTE, greatest(arrived_at, started_at), date_trunc('minute', started_at)
           ) + to_minutes(unnest([5, 10])) AS reported_at
    FROM runs JOIN decoded USING (topic, partition_id)
    WHERE reason IS NULL
      AND CASE WHEN resumes THEN record_offset >= saved_offset ELSE arrived_at >= started_at END
)
SELECT run_id, reported_at, symbol, count(*) AS tick_count, sum(close) / 10 AS avg_close
FROM reported
WHERE stopped_at IS NULL OR reported_at <= stopped_at
GROUP BY ALL
