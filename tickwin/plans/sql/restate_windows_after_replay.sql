-- uses: merged_bars
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start, symbol,
       round(sum(stored.close) / 10, 6) AS old_avg_close,
       round(sum(merged.close) / 10, 6) AS new_avg_close,
       round(sum(stored.close) - sum(stored.open), 6) AS old_profit,
       round(sum(merged.close) - sum(merged.open), 6) AS new_profit
FROM (SELECT *, unnest([0, 5]) AS back FROM merged_bars)
GROUP BY ALL
HAVING old_avg_close IS DISTINCT FROM new_avg_close OR old_profit IS DISTINCT FROM new_profit
