-- uses: merged_bars
WITH active_minutes AS (
    SELECT DISTINCT date_trunc('minute', received_at) AS active
    FROM recorded_ticks
    WHERE received_at >= ts AND received_at < ts + INTERVAL 1 MINUTE
),
outages AS (
    SELECT active + INTERVAL 1 MINUTE AS outage_start,
           lead(active) OVER (ORDER BY active) AS outage_end,
           coalesce(outage_end, (SELECT date_trunc('minute', max(received_at)) + INTERVAL 1 MINUTE
                                 FROM recorded_ticks)) AS measured_to
    FROM active_minutes
    QUALIFY measured_to >= outage_start + INTERVAL 5 MINUTE
)
SELECT outage_start, outage_end, date_diff('minute', outage_start, measured_to) AS minutes,
       count(DISTINCT date_trunc('minute', ts)) AS covered_minutes, count(ts) AS replay_bars
FROM outages LEFT JOIN replayed_bars ON ts >= outage_start AND ts < measured_to
GROUP BY ALL
