-- Decodes `payloads`. The pattern cuts trailing text off an object nested up to three deep.
objects AS (
    SELECT *, CASE WHEN json_valid(head) THEN head::JSON END AS root
    FROM (
        SELECT *, regexp_extract(payload, replace(
            '^[ \t\r\n]*\{(?:X|\{(?:X|\{(?:X)*\})*\})*\}', 'X', '[^{}"]|"(?:[^"\\]|\\.)*"')) AS head
        FROM payloads)
),
fields AS (
    SELECT *,
           coalesce(json_type(root, '$.priceData'), 'NULL') AS bar_type,
           [nullif(text, '') FOR text IN json_extract_string(root, [
               '$.priceData.open', '$.priceData.high', '$.priceData.low',
               '$.priceData.close', '$.priceData.volume'])] AS amounts,
           len([text FOR text IN amounts IF NOT regexp_full_match(
               text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')]) AS unreadable
    FROM objects
),
decoded AS (
    SELECT *,
           root->>'symbol' AS symbol,
           root->>'timestamp' AS time_text,
           CASE WHEN regexp_full_match(time_text,
                   '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
               THEN make_timestamp(epoch_us(try_cast(
                   regexp_replace(time_text, '(:\d\d:[\d.]+)$', '\1Z') AS TIMESTAMPTZ)))
           END AS ts,
           try_cast(amounts[1] AS DOUBLE) AS open,
           try_cast(amounts[2] AS DOUBLE) AS high,
           try_cast(amounts[3] AS DOUBLE) AS low,
           try_cast(amounts[4] AS DOUBLE) AS close,
           try_cast(amounts[5] AS DOUBLE) AS volume,
           root IS NOT NULL AND bar_type IN ('OBJECT', 'NULL') AND unreadable = 0 AS well_formed,
           CASE WHEN is_absent THEN 'no_value'
                WHEN root IS NULL THEN 'not_json_object'
                WHEN bar_type <> 'OBJECT' THEN 'no_price_data'
                WHEN unreadable > 0 THEN 'bad_number'
                WHEN open IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_amount'
           END AS reason
    FROM fields
)
