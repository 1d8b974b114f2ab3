WITH bars AS (
    SELECT *,
        if(x_start > x_end, ct_minute_of_day >= x_start OR ct_minute_of_day <= x_end,
            ct_minute_of_day BETWEEN x_start AND x_end) AS x,
        if(y_start > y_end, ct_minute_of_day >= y_start OR ct_minute_of_day <= y_end,
            ct_minute_of_day BETWEEN y_start AND y_end) AS y
    FROM analysis_requests JOIN {{check_analysis_requests}} USING (request_id) JOIN bars_1m USING (instrument_id)
    WHERE error_code IS NULL AND trading_date_ct_int BETWEEN start_date AND end_date
), days AS (
    SELECT request_id, trading_date_ct_int,
        arg_min(open, ts_start_utc) FILTER (x) AS x_open, max(high) FILTER (x) AS x_high, min(low) FILTER (x) AS x_low,
        arg_max(close, ts_start_utc) FILTER (x) AS x_close, count(*) FILTER (x) AS x_bar_count,
        arg_min(open, ts_start_utc) FILTER (y) AS y_open, max(high) FILTER (y) AS y_high, min(low) FILTER (y) AS y_low,
        arg_max(close, ts_start_utc) FILTER (y) AS y_close, count(*) FILTER (y) AS y_bar_count,
        CASE WHEN (x_minutes - x_bar_count) / x_minutes > x_tol OR (y_minutes - y_bar_count) / y_minutes > y_tol
             THEN 'MISSING_EXCEEDS_TOLERANCE' WHEN x_bar_count = 0 OR y_bar_count = 0 THEN 'NO_DATA' END AS reason
    FROM bars
    GROUP BY request_id, trading_date_ct_int, x_minutes, y_minutes, x_tol, y_tol
)
SELECT * EXCLUDE (reason), reason IS NULL AS included, reason AS exclusion_reason FROM days
