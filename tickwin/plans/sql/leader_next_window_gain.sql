-- uses: sound_by_tick_time, window_totals
SELECT leader.window_start, leader.symbol, leader.profit,
       max(later.profit / later.sum_open) FILTER (later.symbol = leader.symbol) AS next_gain,
       avg(later.profit / later.sum_open) AS market_gain
FROM profit_leaders leader
LEFT JOIN sliding later ON later.window_start = leader.window_start + INTERVAL 10 MINUTE
GROUP BY ALL
