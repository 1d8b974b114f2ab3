WITH bars AS (
    SELECT *, min(ts_start_utc) FILTER (if(gap_size > 0, low <= prev_close, high >= prev_close))
        OVER (PARTITION BY instrument_id, trading_date_ct_int) AS fill_ts_utc
    FROM {{gap_fill_daily}} JOIN {{regular_bars}} USING (instrument_id, trading_date_ct_int)
    WHERE gap_size != 0
)
SELECT instrument_id, trading_date_ct_int, gap_size, fill_ts_utc,
    (fill_ts_utc - min(ts_start_utc)) / 60 AS minutes_to_fill,
    greatest(0, max(if(gap_size > 0, high - next_open, next_open - low)) FILTER (fill_ts_utc IS NULL
        OR ts_start_utc < fill_ts_utc))
        AS max_move_away
FROM bars
GROUP BY instrument_id, trading_date_ct_int, gap_size, fill_ts_utc
