-- uses: recorded_ticks, live_ticks
WITH recorded AS (
    SELECT symbol, ts, last([open, close, volume] ORDER BY received_at, tick_id) AS stored
    FROM finite_ticks
    GROUP BY ALL
),
arrivals AS (SELECT arrived_at FROM payloads WHERE topic = 'ticks.live'),
on_topic AS (
    SELECT symbol, ts,
           last([open, close, volume] ORDER BY arrived_at, partition_id, record_offset) AS sent
    FROM live_ticks
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
      AND isfinite(open) AND isfinite(close) AND isfinite(volume)
    GROUP BY ALL
)
SELECT date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (stored = sent) AS matching,
       count(*) FILTER (stored <> sent) AS differing,
       count(*) FILTER (sent IS NULL) AS history_only,
       count(*) FILTER (stored IS NULL) AS topic_only,
       coalesce(hour_start BETWEEN (SELECT min(received_at) FROM recorded_ticks)
           AND (SELECT max(received_at) - INTERVAL 1 HOUR FROM recorded_ticks), false
       ) AS in_history_span,
       coalesce(hour_start BETWEEN (SELECT min(arrived_at) FROM arrivals)
           AND (SELECT max(arrived_at) - INTERVAL 1 HOUR FROM arrivals), false
       ) AS in_topic_span
FROM recorded FULL JOIN on_topic USING (symbol, ts)
GROUP BY 1
