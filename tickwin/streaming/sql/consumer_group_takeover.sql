-- uses: takeover_figures, number_texts
SELECT run_id, analysis, reported_at, symbol, number AS metric,
       printf(wording, coalesce(symbol, 'null'), printed) AS message
FROM numbers JOIN number_texts ON plain = number::VARCHAR
