-- uses: sound_by_tick_time, window_totals
gains AS (
    SELECT window_start, symbol, profit / sum_open AS gain,
           count(*) OVER (PARTITION BY symbol) AS own_windows
    FROM tumbling
),
correlated AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
           count(*) AS shared_windows, corr(a.gain, b.gain) AS correlation
    FROM gains a JOIN gains b ON a.window_start = b.window_start AND a.symbol < b.symbol
    GROUP BY ALL
    HAVING shared_windows >= 12
       AND 2 * shared_windows >= max(greatest(a.own_windows, b.own_windows))
       AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) AND correlation >= 0.7
)
