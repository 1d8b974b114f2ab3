-- Staged rows, with whether their values are sound and whether they may be stored.
SELECT *,
    coalesce(ct_minute_of_day BETWEEN 0 AND 1439 AND volume >= 0 AND trades_count >= 0 AND high >= low
        AND instrument_id IS NOT NULL AND ts_start_utc IS NOT NULL AND trading_date_ct_int IS NOT NULL
        AND open IS NOT NULL AND close IS NOT NULL, false) AS sound,
    coalesce(sound AND instrument_id IN (SELECT instrument_id FROM instruments)
        AND (source_import_id IS NULL OR source_import_id IN (SELECT import_id FROM imports)), false) AS valid
FROM staged_bars
