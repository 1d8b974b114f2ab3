SELECT stage_id, source_import_id, instrument_id, ts_start_utc, trading_date_ct_int, ct_minute_of_day,
    open, high, low, close, volume, trades_count, count(*) OVER copies AS row_count,
    count(DISTINCT (open, high, low, close, volume, trades_count)) OVER copies AS version_count
FROM staged_bars
WHERE instrument_id IS NOT NULL AND ts_start_utc IS NOT NULL
WINDOW copies AS (PARTITION BY source_import_id, instrument_id, ts_start_utc)
QUALIFY row_number() OVER (copies ORDER BY stage_id) = 1
