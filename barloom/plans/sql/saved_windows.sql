-- The saved windows whose bounds are minutes of day.
SELECT window_id AS window_key, start_minute_ct AS first_minute, end_minute_ct AS last_minute
FROM window_specs
WHERE start_minute_ct BETWEEN 0 AND 1439 AND end_minute_ct BETWEEN 0 AND 1439
