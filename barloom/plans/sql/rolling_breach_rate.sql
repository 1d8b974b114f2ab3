SELECT instrument_id, symbol, trading_date_ct_int, count(*) FILTER (included) OVER frame AS rolling_n,
    count(*) FILTER (broke_either) OVER frame AS rolling_breach_count,
    rolling_breach_count / nullif(rolling_n, 0) AS rolling_breach_rate,
    count(*) FILTER (NOT included) OVER frame AS rolling_excluded_days
FROM {{range_break_daily}} JOIN instruments USING (instrument_id)
WINDOW frame AS (PARTITION BY instrument_id ORDER BY trading_date_ct_int ROWS 19 PRECEDING)
