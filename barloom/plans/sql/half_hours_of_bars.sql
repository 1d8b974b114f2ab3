-- The 30-minute bars of a relation named bars.
WITH grouped AS (
    SELECT instrument_id, min(ts_start_utc) AS bucket_start_utc, trading_date_ct_int,
        ct_minute_of_day // 30 * 30 AS minute, first(open ORDER BY ts_start_utc) AS open, max(high) AS high,
        min(low) AS low,
        last(close ORDER BY ts_start_utc) AS close, sum(volume)::BIGINT AS volume,
        sum(trades_count)::BIGINT AS trades_count,
        count(*)::INT AS bar_count_1m
    FROM bars
    GROUP BY instrument_id, trading_date_ct_int, minute, floor(ts_start_utc / 60) - ct_minute_of_day % 30
)
SELECT instrument_id, bucket_start_utc, trading_date_ct_int, minute AS bucket_ct_minute_of_day,
    CASE WHEN minute BETWEEN 510 AND 930 THEN 'RTH' WHEN minute NOT IN (960, 990) THEN 'ON' END AS session,
    CASE session WHEN 'RTH' THEN (minute - 510) // 30 WHEN 'ON' THEN (minute + 420) % 1440 // 30 END AS period_index,
    CASE WHEN session = 'RTH' THEN chr(65 + period_index)
         ELSE repeat('a', period_index // 26) || chr(97 + period_index % 26) END AS tpo,
    open, high, low, close, volume, trades_count, bar_count_1m, (bar_count_1m = 30)::INT AS is_complete
FROM grouped
