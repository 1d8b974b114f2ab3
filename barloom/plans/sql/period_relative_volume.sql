SELECT instrument_id, bucket_start_utc, trading_date_ct_int, session, period_index, volume, high - low AS range,
    count(*) OVER baseline AS baseline_n, volume / nullif(avg(volume) OVER baseline, 0) AS relative_volume,
    (high - low) / nullif(avg(high - low) OVER baseline, 0) AS relative_range
FROM {{bars_30m}}
WHERE session IS NOT NULL AND bar_count_1m = 30
WINDOW baseline AS (
    PARTITION BY instrument_id, session,
    period_index ORDER BY bucket_start_utc ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
