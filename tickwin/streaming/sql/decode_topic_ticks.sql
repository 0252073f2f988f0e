-- uses: live_ticks
SELECT * FROM live_ticks
