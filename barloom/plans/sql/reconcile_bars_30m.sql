WITH expected AS (WITH bars AS {{merge_overwrite}} FROM {{half_hours_of_bars}}),
stored AS (WITH bars AS (FROM bars_1m) FROM {{half_hours_of_bars}})
SELECT instrument_id, bucket_start_utc, coalesce(e.trading_date_ct_int, s.trading_date_ct_int) AS trading_date_ct_int,
    CASE WHEN s.volume IS NULL THEN 'missing' WHEN e.volume IS NULL THEN 'orphan' ELSE 'stale' END AS finding,
    s.close AS stored_close, e.close AS expected_close, s.volume AS stored_volume, e.volume AS expected_volume,
    s.bar_count_1m AS stored_bar_count_1m, e.bar_count_1m AS expected_bar_count_1m
FROM (FROM stored EXCEPT FROM expected) s
    FULL JOIN (FROM expected EXCEPT FROM stored) e USING (instrument_id, bucket_start_utc)
