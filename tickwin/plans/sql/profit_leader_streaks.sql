-- uses: sound_by_tick_time, window_totals
WITH numbered AS (
    SELECT *, window_start - to_minutes(
        5 * row_number() OVER (PARTITION BY symbol ORDER BY window_start)) AS island
    FROM profit_leaders
),
streaks AS (
    SELECT min(window_start) AS first_start, max(window_start) AS last_start, symbol,
           count(*) AS window_count
    FROM numbered
    GROUP BY symbol, island
)
SELECT streaks.*, earlier.symbol AS previous_symbol
FROM streaks
LEFT JOIN profit_leaders earlier ON earlier.window_start = first_start - INTERVAL 5 MINUTE
