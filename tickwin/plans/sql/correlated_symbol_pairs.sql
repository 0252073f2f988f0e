-- uses: symbol_correlations
SELECT * FROM correlated
