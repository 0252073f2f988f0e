WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
item_windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS run
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
),
runs AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts, (SELECT DISTINCT size FROM item_windows) WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM runs JOIN item_windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
