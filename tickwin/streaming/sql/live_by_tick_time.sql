-- uses: live_ticks
timed AS (SELECT *, ts AS clock FROM timely_ticks)
