WITH windows AS {{saved_windows}}
SELECT window_key AS window_id, instrument_id, trading_date_ct_int,
    if(first_minute % 30 = 0 AND last_minute % 30 = 29, '30m', '1m') AS resolution,
    open, high, low, close, range, volume, trades_count, bar_count
FROM {{metrics_of_windows}} JOIN windows USING (window_key)
