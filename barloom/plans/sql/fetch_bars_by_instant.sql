SELECT chart_id, row_number() OVER (PARTITION BY chart_id ORDER BY ts_start_utc) AS bar_no, instrument_id, ts_start_utc,
    open, high, low, close, volume, trades_count
FROM chart_requests JOIN bars_1m USING (instrument_id)
WHERE ts_start_utc BETWEEN from_utc AND to_utc
