-- uses: recorded_ticks, line_payloads, decoded_payloads
stored_bars AS (
    SELECT symbol, ts,
           last(struct_pack(open, high, low, close, volume) ORDER BY received_at, tick_id) AS stored
    FROM finite_ticks
    GROUP BY ALL
),
replayed_bars AS (
    SELECT symbol, ts,
           last(struct_pack(open, high, low, close, volume) ORDER BY file_name, line_no) AS replayed
    FROM decoded
    WHERE reason IS NULL AND symbol IS NOT NULL AND ts IS NOT NULL
      AND isfinite(open) AND isfinite(close) AND isfinite(volume)
    GROUP BY ALL
),
merged_bars AS (
    SELECT *, coalesce(replayed, stored) AS merged
    FROM stored_bars FULL JOIN replayed_bars USING (symbol, ts)
)
