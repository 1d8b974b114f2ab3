WITH bars AS {{merge_overwrite}},
winners AS {{first_valid_rows}},
touched AS (
    SELECT instrument_id, trading_date_ct_int FROM winners
    UNION
    SELECT instrument_id, trading_date_ct_int FROM bars_1m SEMI JOIN winners USING (instrument_id, ts_start_utc)
)
SELECT s.*, t.instrument_id IS NOT NULL AS refreshed
FROM {{sessions_of_bars}} s
LEFT JOIN touched t ON t.instrument_id = s.instrument_id AND t.trading_date_ct_int = s.trading_date_ct_int
