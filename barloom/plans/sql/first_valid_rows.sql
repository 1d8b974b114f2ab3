-- The first valid staged row of each bar key.
SELECT * EXCLUDE (sound, valid, staged_at_utc), count(*) OVER (PARTITION BY instrument_id, ts_start_utc) AS row_count
FROM {{checked_staged_bars}}
WHERE valid
QUALIFY row_number() OVER (PARTITION BY instrument_id, ts_start_utc ORDER BY stage_id) = 1
