-- uses: sound_by_tick_time, window_totals
SELECT window_start::DATE AS trade_date, symbol,
       count(profit) AS profit_wins,
       count(volume) AS volume_wins,
       count(profit + volume) AS double_wins
FROM profit_leaders
FULL JOIN (SELECT * FROM volume_leaders WHERE volume_rule = 'absolute') USING (window_start, symbol)
GROUP BY ALL
