-- uses: report_lines
SELECT window_start, symbol, metric AS avg_close, message
FROM report_lines
WHERE analysis = 'moving_average'
