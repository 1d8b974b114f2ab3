WITH bars AS (
    SELECT 'staged_bars' AS table_name, * FROM staged_bars UNION ALL BY NAME SELECT 'bars_1m' AS table_name,
        * FROM bars_1m
), timed AS MATERIALIZED (
    SELECT *, timezone('America/Chicago', to_timestamp(ts_start_utc)) AS chicago
    FROM bars
    WHERE instrument_id IS NOT NULL AND trading_date_ct_int IS NOT NULL AND ct_minute_of_day IS NOT NULL
      AND ts_start_utc >= 0 AND ts_start_utc < epoch(TIMESTAMP '9999-01-01')
)
SELECT DISTINCT table_name, instrument_id, ts_start_utc, trading_date_ct_int, ct_minute_of_day,
    strftime(chicago::DATE + (hour(chicago) >= 17)::INT, '%Y%m%d')::INT AS expected_trading_date,
    (hour(chicago) * 60 + minute(chicago))::INT AS expected_minute, ts_start_utc % 60 != 0 AS off_minute
FROM timed
WHERE off_minute OR expected_minute != ct_minute_of_day OR expected_trading_date != trading_date_ct_int
