WITH winners AS (SELECT * EXCLUDE (stage_id, row_count) FROM {{first_valid_rows}})
FROM bars_1m ANTI JOIN winners USING (instrument_id, ts_start_utc)
UNION ALL BY NAME
FROM winners
