WITH named AS (
    SELECT s.*, import_id, merge_policy, started_at_utc
    FROM {{checked_staged_bars}} s JOIN imports ON source_import_id = import_id
), marked AS (
    SELECT *,
        valid
        AND NOT EXISTS (FROM bars_1m b WHERE b.instrument_id = n.instrument_id AND b.ts_start_utc = n.ts_start_utc)
        AND rank() OVER (PARTITION BY valid, instrument_id, ts_start_utc ORDER BY started_at_utc, import_id) = 1
            AS inserts
    FROM named n
)
SELECT import_id, if(bool_or(valid), 'success', 'failed') AS status, if(bool_or(valid), count(*), 0) AS row_count_read,
    if(bool_or(valid), count(*) FILTER (NOT valid), 0) AS row_count_rejected,
    count(*) FILTER (inserts) AS row_count_inserted,
    count(*) FILTER (valid AND NOT inserts AND merge_policy = 'overwrite') AS row_count_updated,
    min(ts_start_utc) FILTER (valid) AS ts_min_utc, max(ts_start_utc) FILTER (valid) AS ts_max_utc
FROM marked
GROUP BY import_id
UNION ALL
SELECT import_id, status, row_count_read, row_count_rejected, row_count_inserted, row_count_updated, ts_min_utc,
    ts_max_utc
FROM imports ANTI JOIN named USING (import_id)
