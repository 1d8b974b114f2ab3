WITH matched AS (
    SELECT instrument_id, ts_start_utc, b.open IS NOT NULL AS stored, unnest(['skip', 'overwrite']) AS merge_policy
    FROM {{checked_staged_bars}} LEFT JOIN bars_1m b USING (instrument_id, ts_start_utc)
    WHERE valid
)
SELECT instrument_id, merge_policy, count(*) FILTER (NOT stored) AS inserted,
    count(*) FILTER (stored AND merge_policy = 'overwrite') AS updated,
    count(DISTINCT ts_start_utc) FILTER (NOT stored) AS new_keys,
    count(DISTINCT ts_start_utc) FILTER (stored) AS matched_keys,
    count(*) - count(DISTINCT ts_start_utc) AS repeated_rows
FROM matched
GROUP BY instrument_id, merge_policy
