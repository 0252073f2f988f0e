-- uses: live_ticks
previewed AS (
    SELECT *, date_trunc('minute', arrived_at) AS batch_start,
           row_number() OVER (
               PARTITION BY batch_start ORDER BY partition_id, record_offset)::INT AS place
    FROM live_records
    WHERE well_formed
    QUALIFY place <= 10
),
numbers AS (
    SELECT batch_start, place, unnest(range(5)) AS field_order,
           unnest(['close', 'high', 'open', 'low', 'volume']) AS field_name,
           unnest([close, high, open, low, volume]) AS number
    FROM previewed
    WHERE bar_type = 'OBJECT'
)
