-- uses: sound_by_tick_time, window_totals
SELECT window_start,
       sum(t.tick_count)::BIGINT AS tick_count,
       count(*) AS symbol_count,
       count(*) FILTER (t.profit > 0) AS gainers,
       count(*) FILTER (t.profit < 0) AS losers,
       last(symbol ORDER BY t.profit, symbol) AS profit_symbol,
       max(t.profit) AS profit,
       last(symbol ORDER BY volume, symbol) AS volume_symbol,
       max(volume) AS abs_volume,
       max(volume) / nullif(sum(volume), 0) AS volume_share
FROM (SELECT *, round(abs_volume, 6) AS volume FROM tumbling) t
GROUP BY window_start
