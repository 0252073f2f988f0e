-- uses: report_lines
SELECT * FROM report_lines
