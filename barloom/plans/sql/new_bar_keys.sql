SELECT instrument_id, ts_start_utc, stage_id, row_count
FROM {{first_valid_rows}} ANTI JOIN bars_1m USING (instrument_id, ts_start_utc)
