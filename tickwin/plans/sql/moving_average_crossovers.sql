-- uses: crossover_signals
SELECT * FROM signals
