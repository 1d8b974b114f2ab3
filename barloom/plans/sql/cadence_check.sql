WITH steps AS (
    SELECT file_id, ts_start_utc,
        ts_start_utc - lag(ts_start_utc) OVER (PARTITION BY file_id ORDER BY ts_start_utc) AS step
    FROM (SELECT DISTINCT file_id, ts_start_utc FROM {{parsed_rows}} WHERE is_bar)
)
SELECT file_id, count(ts_start_utc) AS distinct_instants,
    (list(step ORDER BY step) FILTER (step IS NOT NULL))[count(step) // 2 + 1] AS median_delta_seconds,
    coalesce(median_delta_seconds = 60, false) AS passed
FROM import_files LEFT JOIN steps USING (file_id)
GROUP BY file_id
