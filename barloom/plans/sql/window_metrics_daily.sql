WITH windows (window_key, first_minute, last_minute) AS (VALUES ('first hour', 510, 569))
SELECT * EXCLUDE (window_key), bar_count >= 54 AS is_complete,
    if(bar_count >= 54, NULL, 'MISSING_EXCEEDS_TOLERANCE') AS exclusion_reason
FROM {{metrics_of_windows}}
