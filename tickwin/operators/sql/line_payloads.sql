payloads AS (
    SELECT file_name, line_no, false AS is_absent, line_text AS payload FROM replay_lines
)
