recorded_ticks AS (
    SELECT tick_id, symbol,
           make_timestamp(epoch_us(ts)) AS ts,
           make_timestamp(epoch_us(received_at)) AS received_at,
           price_data.open AS open, price_data.high AS high, price_data.low AS low,
           price_data.close AS close, price_data.volume AS volume
    FROM tick_history
),
complete_ticks AS (
    SELECT * FROM recorded_ticks
    WHERE ts IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
),
finite_ticks AS (
    SELECT * FROM complete_ticks
    WHERE symbol IS NOT NULL AND isfinite(open) AND isfinite(close) AND isfinite(volume)
),
sound_ticks AS (
    SELECT * FROM finite_ticks WHERE open > 0 AND close > 0
)
