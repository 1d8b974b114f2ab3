FROM bars_1m
UNION ALL BY NAME
SELECT * EXCLUDE (stage_id, row_count) FROM {{first_valid_rows}} ANTI JOIN bars_1m USING (instrument_id, ts_start_utc)
