-- uses: minute_closes
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY minute_start) AS n FROM minute_closes
),
smoothed AS (
    SELECT *, close AS ema FROM numbered WHERE n = 1
    UNION ALL
    SELECT bar.*, ema + 2 / 11 * (bar.close - ema)
    FROM smoothed JOIN numbered bar ON bar.symbol = smoothed.symbol AND bar.n = smoothed.n + 1
)
SELECT symbol, minute_start, close, ema FROM smoothed
