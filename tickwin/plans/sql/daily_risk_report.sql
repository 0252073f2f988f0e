-- uses: recorded_ticks
WITH prices AS (
    SELECT symbol, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
           last(close ORDER BY ts, received_at, tick_id) AS price
    FROM sound_ticks GROUP BY ALL
),
changes AS (
    SELECT own.symbol, own.window_start, ln(own.price / earlier.price) AS change,
           median(change) OVER (PARTITION BY own.window_start) AS market
    FROM prices own JOIN prices earlier
      ON earlier.symbol = own.symbol
     AND earlier.window_start = own.window_start - INTERVAL 10 MINUTE
)
SELECT window_start::DATE AS trade_date, symbol, count(*) AS return_count,
       sqrt(sum(change * change)) AS volatility,
       0 - list(change ORDER BY change)[ceil(count(*) / 20)::INTEGER] AS value_at_risk,
       CASE WHEN max(market) - min(market) >= 1e-9 THEN regr_slope(change, market) END AS beta
FROM changes
GROUP BY ALL
