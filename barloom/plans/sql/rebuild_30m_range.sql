WITH bars AS {{merge_overwrite}},
ranges AS (
    SELECT instrument_id, s.source_import_id,
        min(least(s.trading_date_ct_int, b.trading_date_ct_int)) AS td_min,
        max(greatest(s.trading_date_ct_int, b.trading_date_ct_int)) AS td_max
    FROM {{checked_staged_bars}} s LEFT JOIN bars_1m b USING (instrument_id, ts_start_utc)
    WHERE valid
    GROUP BY ALL
)
SELECT *,
    (SELECT max(source_import_id) FROM ranges r
     WHERE r.instrument_id = h.instrument_id AND h.trading_date_ct_int BETWEEN td_min AND td_max)
         AS derived_from_import_id
FROM {{half_hours_of_bars}} h
