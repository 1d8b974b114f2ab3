WITH windows AS {{saved_windows}}
SELECT window_key AS window_id, role, instrument_id, trading_date_ct_int, bar_count AS observed_bar_count,
    expected_bar_count,
    greatest(expected_bar_count - bar_count, 0) AS missing_bar_count,
    missing_bar_count / expected_bar_count AS missing_ratio,
    tolerance_used, missing_ratio <= tolerance_used AS is_complete,
    if(is_complete, NULL, 'MISSING_EXCEEDS_TOLERANCE') AS exclusion_reason
FROM (SELECT *, unnest(['X', 'Y']) AS role, unnest([0.1, 0]::DOUBLE[]) AS tolerance_used FROM {{metrics_of_windows}})
