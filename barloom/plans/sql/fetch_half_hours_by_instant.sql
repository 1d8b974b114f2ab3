SELECT chart_id, row_number() OVER (PARTITION BY chart_id ORDER BY bucket_start_utc) AS bar_no,
    b.* EXCLUDE (derived_from_import_id)
FROM chart_requests c JOIN {{bars_30m}} b ON b.instrument_id = c.instrument_id
WHERE bucket_start_utc BETWEEN from_utc AND to_utc
