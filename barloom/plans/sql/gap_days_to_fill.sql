WITH fills AS (
    SELECT g.instrument_id, g.trading_date_ct_int, prev_close, gap_size, min(ts_start_utc) AS fill_ts_utc,
        arg_min(b.trading_date_ct_int, ts_start_utc) AS fill_trading_date
    FROM {{gap_fill_daily}} g
    LEFT JOIN {{regular_bars}} b ON b.instrument_id = g.instrument_id AND b.trading_date_ct_int >= g.trading_date_ct_int
        AND if(gap_size > 0, low <= prev_close, high >= prev_close)
    WHERE gap_size != 0
    GROUP BY ALL
), days AS (
    SELECT DISTINCT instrument_id, trading_date_ct_int FROM bars_1m
)
SELECT *,
    CASE WHEN fill_ts_utc IS NOT NULL THEN (
        SELECT count(*) FROM days d
        WHERE d.instrument_id = f.instrument_id AND d.trading_date_ct_int > f.trading_date_ct_int
          AND d.trading_date_ct_int <= f.fill_trading_date
    ) END AS days_to_fill
FROM fills f
