WITH strings AS (
    SELECT doc_id, start, data[start:start + 49] AS string
    FROM (SELECT doc_id, encode(text) AS data, unnest(range(1, strlen(text) + 1)) AS start
          FROM documents)
),
repeats AS (
    SELECT doc_id, start, string[1:1] AS byte,
           octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeated
    FROM strings
),
bytes AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY start ROWS 49 PRECEDING) AS gone
    FROM repeats
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY start) AS opens
    FROM bytes
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY start) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
