-- uses: recorded_ticks
SELECT ts::DATE AS trade_date, symbol, count(*) AS tick_count,
       max(close - trough) AS best_gain, max((peak - close) / peak) AS max_drawdown
FROM (
    SELECT *, min(close) OVER so_far AS trough, max(close) OVER so_far AS peak
    FROM sound_ticks
    WINDOW so_far AS (PARTITION BY symbol, ts::DATE ORDER BY ts, received_at, tick_id))
GROUP BY ALL
