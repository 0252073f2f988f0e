-- How report lines print each `number` of `numbers`; `plain` is its text in DuckDB, to join on.
number_texts AS (
    SELECT DISTINCT number::VARCHAR AS plain,
           CASE WHEN isnan(number) THEN 'NaN'
                WHEN isinf(number) THEN replace(plain, 'inf', 'Infinity')
                WHEN number = 0 OR abs(number) >= 0.001 AND abs(number) < 1e7 THEN plain
                ELSE regexp_replace(
                    [text FOR text IN [printf('%.' || n || 'e', number) FOR n IN range(1, 17)]
                     IF text::DOUBLE = number][1], 'e\+?(-?)0*', 'E\1')
           END AS printed
    FROM numbers
    WHERE number IS NOT NULL
)
