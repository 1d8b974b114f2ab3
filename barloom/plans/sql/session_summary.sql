WITH measured AS (
    SELECT *, unnest(['range', 'volume', 'trades_count']) AS metric,
        unnest([if(is_complete, n, NULL) FOR n IN [range, volume, trades_count]]) AS value
    FROM {{session_daily}}
)
SELECT instrument_id, session, metric, count(value) AS included_days, count(*) - count(value) AS excluded_days,
    max(exclusion_reason) AS exclusion_reason, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM measured
GROUP BY instrument_id, session, metric
