-- uses: recorded_ticks
minute_closes AS (
    SELECT symbol, date_trunc('minute', ts) AS minute_start,
           last(close ORDER BY ts, received_at, tick_id) AS close
    FROM sound_ticks
    GROUP BY ALL
)
