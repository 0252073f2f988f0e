-- uses: live_ticks
timed AS (SELECT *, arrived_at AS clock FROM live_ticks)
