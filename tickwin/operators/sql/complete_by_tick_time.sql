-- uses: recorded_ticks
timed AS (SELECT *, ts AS clock FROM complete_ticks)
