WITH pairs AS (
    SELECT *, lag(trading_date_ct_int) OVER earlier AS prev_trading_date, lag(x_close) OVER earlier AS last_close,
        lag(x_bars) OVER earlier >= 405 AND x_bars >= 405 AND hour_bars >= 54 AS included
    FROM {{session_extremes}}
    WINDOW earlier AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int)
)
SELECT instrument_id, trading_date_ct_int, prev_trading_date, if(included, last_close, NULL) AS prev_close,
    if(included, x_open, NULL) AS next_open, next_open - prev_close AS gap_size,
    CASE WHEN gap_size > 0 THEN 'up' WHEN gap_size < 0 THEN 'down' WHEN gap_size = 0 THEN 'flat' END AS gap_direction,
    CASE gap_direction WHEN 'up' THEN x_low <= prev_close WHEN 'down' THEN x_high >= prev_close WHEN 'flat'
        THEN true END
        AS filled_in_rth,
    CASE gap_direction WHEN 'up' THEN hour_low <= prev_close WHEN 'down' THEN hour_high >= prev_close WHEN 'flat'
        THEN true END
        AS filled_in_first_hour,
    included, if(included, NULL, 'MISSING_EXCEEDS_TOLERANCE') AS exclusion_reason
FROM pairs
WHERE prev_trading_date IS NOT NULL
