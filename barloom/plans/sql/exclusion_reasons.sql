WITH judged AS (
    SELECT instrument_id, policy, x_bars < x_needed OR y_bars < y_needed AS too_few,
        if(too_few, x_bars < x_needed, x_bars = 0) AS x_fails, if(too_few, y_bars < y_needed, y_bars = 0) AS y_fails
    FROM (
        SELECT *, unnest(['strict', 'tolerant', 'open']) AS policy, unnest([450, 405, 0]) AS x_needed,
            unnest([930, 744, 0]) AS y_needed
        FROM {{session_extremes}}
    )
)
SELECT instrument_id, policy, if(too_few, 'MISSING_EXCEEDS_TOLERANCE', 'NO_DATA') AS exclusion_reason,
    if(x_fails AND y_fails, 'BOTH', if(x_fails, 'X', 'Y')) AS failing_window, count(*) AS excluded_days
FROM judged
WHERE x_fails OR y_fails
GROUP BY ALL
