-- uses: merged_bars
SELECT symbol, ts, merged.*,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN replayed IS NULL THEN 'kept'
            WHEN stored IS NOT DISTINCT FROM replayed THEN 'unchanged'
            ELSE 'updated'
       END AS outcome
FROM merged_bars
