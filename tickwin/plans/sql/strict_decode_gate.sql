-- uses: topic_payloads, decoded_payloads
WITH judged AS (
    SELECT partition_id, record_offset,
           reason IS NOT NULL
           OR NOT list_has_all(['symbol', 'timestamp', 'priceData'], json_keys(root))
           OR NOT list_has_all(
               ['close', 'high', 'open', 'low', 'volume'], json_keys(root, '$.priceData')) AS fatal,
           min(record_offset) FILTER (fatal) OVER (PARTITION BY partition_id) AS stop
    FROM decoded
    WHERE topic = 'ticks.live'
)
SELECT partition_id, count(*) AS record_count, count(*) FILTER (fatal) AS fatal_count,
       stop AS first_fatal_offset,
       count(*) FILTER (stop IS NULL OR record_offset < stop) AS records_before
FROM judged
GROUP BY partition_id, stop
