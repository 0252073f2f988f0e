-- uses: sound_by_tick_time, window_totals
SELECT window_start,
       CASE WHEN profit > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (
           PARTITION BY window_start, profit > 0
           ORDER BY round(abs(profit / sum_open), 9) DESC, symbol DESC)::INT AS place,
       symbol, profit, profit / sum_open AS gain
FROM sliding
WHERE profit <> 0
QUALIFY place <= 3
