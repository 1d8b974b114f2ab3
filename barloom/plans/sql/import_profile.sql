SELECT file_id, count(line_no) AS rows_read, count(line_no) - count(reject_reason) AS rows_accepted,
    count(reject_reason) AS rows_rejected,
    count(*) FILTER (reject_reason IS NULL AND status != 'ok') AS rows_without_instant,
    count(*) FILTER (is_bar) - count(DISTINCT ts_start_utc) FILTER (is_bar) AS rows_repeated,
    min(ts_start_utc) FILTER (is_bar) AS ts_min_utc, max(ts_start_utc) FILTER (is_bar) AS ts_max_utc,
    min(trading_date_ct_int) FILTER (is_bar) AS td_min, max(trading_date_ct_int) FILTER (is_bar) AS td_max
FROM import_files LEFT JOIN {{parsed_rows}} USING (file_id)
GROUP BY file_id
