-- uses: crossover_signals
WITH fills AS (
    SELECT signals.symbol, crossed_at, direction, min(ts) AS filled_at,
           first(open ORDER BY ts, received_at, tick_id) AS price
    FROM signals LEFT JOIN sound_ticks tick ON tick.symbol = signals.symbol AND ts >= crossed_at
    GROUP BY ALL
),
last_closes AS (
    SELECT symbol, last(close ORDER BY ts, received_at, tick_id) AS last_close
    FROM sound_ticks GROUP BY symbol
),
trades AS (
    SELECT symbol, crossed_at, filled_at AS bought_at, price AS entry_price,
           lead(filled_at) OVER in_order AS sold_at,
           coalesce(lead(price) OVER in_order, last_close) AS exit_price
    FROM fills JOIN last_closes USING (symbol)
    WINDOW in_order AS (PARTITION BY symbol ORDER BY crossed_at)
    QUALIFY direction = 'up' AND price IS NOT NULL
)
SELECT *, product(exit_price / entry_price) OVER so_far AS equity,
       exit_price / first(entry_price) OVER so_far AS hold_equity
FROM trades
WINDOW so_far AS (PARTITION BY symbol ORDER BY crossed_at)
