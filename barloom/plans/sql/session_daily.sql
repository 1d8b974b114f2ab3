WITH windows (window_key, first_minute, last_minute)
    AS (VALUES ('ON', 1020, 509), ('RTH', 510, 959), ('FULL_DAY', 1020, 959))
SELECT instrument_id, trading_date_ct_int, window_key AS session,
    * EXCLUDE (window_key, instrument_id, trading_date_ct_int),
    bar_count >= expected_bar_count AS is_complete,
    if(is_complete, NULL, 'MISSING_EXCEEDS_TOLERANCE') AS exclusion_reason
FROM {{metrics_of_windows}}
