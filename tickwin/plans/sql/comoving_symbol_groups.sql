-- uses: symbol_correlations
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM correlated
),
reached AS (
    SELECT DISTINCT symbol, symbol AS here FROM gains
    UNION
    SELECT symbol, there FROM reached JOIN links USING (here)
)
SELECT symbol, min(here) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
