-- uses: line_payloads, decoded_payloads
timed AS (
    SELECT *, ts AS clock FROM decoded
    WHERE reason IS NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_name DESC, line_no DESC) = 1
)
