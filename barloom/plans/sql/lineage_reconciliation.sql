SELECT import_id, status, row_count_inserted::BIGINT + row_count_updated AS rows_written,
    count(ts_start_utc) AS bars_now,
    rows_written - bars_now AS rows_superseded, min(ts_start_utc) AS first_ts_utc, max(ts_start_utc) AS last_ts_utc,
    bars_now - count(*) FILTER (b.instrument_id = i.instrument_id AND ts_start_utc BETWEEN ts_min_utc AND ts_max_utc)
        AS stray_bars
FROM imports i LEFT JOIN bars_1m b ON source_import_id = import_id
GROUP BY import_id, status, row_count_inserted, row_count_updated
