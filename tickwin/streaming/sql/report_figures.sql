-- uses: live_by_arrival, window_totals
numbers AS (
    SELECT 'moving_average' AS analysis, window_start, symbol,
           round(sum_close / 10, 6) + 0 AS number,
           'Moving Average Closing price of %s is %s' AS wording
    FROM sliding
    UNION ALL
    SELECT 'top_profit', window_start, symbol, profit,
           'Stock with highest profit in last interval is %s with a profit of %s'
    FROM profit_leaders
    UNION ALL
    SELECT 'top_volume', window_start, symbol, volume,
           'Stock with highest volume trade in last interval is %s , with volume %s'
    FROM volume_leaders
    WHERE volume_rule = 'lone_signed'
)
