-- Every data line with its verdict, its values and its instant.
SELECT *, reject_reason IS NULL AND status = 'ok' AS is_bar
FROM {{validate_bars}} JOIN {{normalize_timestamps}} USING (file_id, line_no)
