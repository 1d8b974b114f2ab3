WITH sides AS (
    SELECT *, unnest(['up', 'down']) AS direction
    FROM (SELECT instrument_id,
        unnest(['ON', 'PRIOR_RTH', 'PRIOR_FULL_DAY']) AS reference_range FROM bars_1m GROUP BY instrument_id)
)
SELECT instrument_id, reference_range, direction, count(level) AS days_evaluated, count(breach_ts_utc) AS breakouts,
    count(retrace_ts_utc) AS retraces, 100 * retraces / nullif(breakouts, 0) AS retrace_pct,
    avg(max_extension) AS avg_extension, median(minutes_to_retrace) AS median_minutes
FROM sides LEFT JOIN {{traced_levels}} USING (instrument_id, reference_range, direction)
GROUP BY instrument_id, reference_range, direction
