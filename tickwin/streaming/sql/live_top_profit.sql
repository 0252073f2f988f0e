-- uses: report_lines
SELECT window_start, symbol, metric AS profit, message
FROM report_lines
WHERE analysis = 'top_profit'
