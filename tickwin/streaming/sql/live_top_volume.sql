-- uses: report_lines
SELECT window_start, symbol, metric AS volume, message
FROM report_lines
WHERE analysis = 'top_volume'
