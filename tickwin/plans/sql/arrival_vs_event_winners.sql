-- uses: sound_by_tick_time, window_totals
WITH by_arrival AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(back) AS window_start, symbol,
           round(sum(close) - sum(open), 6) AS profit
    FROM (SELECT *, unnest([0, 5]) AS back FROM sound_ticks)
    GROUP BY ALL
),
arrival_leaders AS (
    SELECT * FROM by_arrival
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY profit DESC, symbol DESC) = 1
)
SELECT window_start, a.symbol AS arrival_symbol, a.profit AS arrival_profit,
       e.symbol AS event_symbol, e.profit AS event_profit,
       coalesce(a.symbol = e.symbol, false) AS same_winner
FROM arrival_leaders a FULL JOIN profit_leaders e USING (window_start)
