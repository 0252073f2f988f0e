-- uses: topic_payloads, decoded_payloads
WITH parents AS (
    SELECT topic, arrived_at, 'root' AS parent, root AS body FROM objects WHERE root IS NOT NULL
    UNION ALL
    SELECT topic, arrived_at, 'priceData', root->'priceData' FROM fields WHERE bar_type = 'OBJECT'
),
members AS (
    SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM parents
)
SELECT topic, parent, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
            ELSE 'number'
       END AS json_type,
       CASE WHEN parent = 'root' THEN field_name IN ('symbol', 'timestamp', 'priceData')
            ELSE field_name IN ('close', 'high', 'open', 'low', 'volume')
       END AS in_schema,
       count(*) AS record_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM members
GROUP BY ALL
