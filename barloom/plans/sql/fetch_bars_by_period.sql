SELECT chart_id, row_number() OVER (PARTITION BY chart_id ORDER BY bucket_start_utc) AS bar_no,
    b.* EXCLUDE (derived_from_import_id)
FROM chart_requests c
JOIN {{bars_30m}} b ON b.instrument_id = c.instrument_id AND b.trading_date_ct_int = c.trading_date_ct_int
WHERE (c.session IS NULL OR c.session = b.session) AND (c.period_index IS NULL OR c.period_index = b.period_index)
