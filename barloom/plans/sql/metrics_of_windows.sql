-- The daily metrics of every row of a relation named windows (window_key, first_minute, last_minute).
WITH days AS (
    SELECT DISTINCT instrument_id, trading_date_ct_int FROM bars_1m
), wanted AS (
    SELECT *, unnest((SELECT list(windows) FROM windows), recursive := true) FROM days
)
SELECT window_key, w.instrument_id, w.trading_date_ct_int, first(b.open ORDER BY ts_start_utc) AS open,
    max(b.high) AS high,
    min(b.low) AS low, last(b.close ORDER BY ts_start_utc) AS close, max(b.high) - min(b.low) AS range,
    sum(b.volume)::BIGINT AS volume, sum(b.trades_count)::BIGINT AS trades_count, count(ts_start_utc) AS bar_count,
    (last_minute - first_minute + if(first_minute > last_minute, 1441, 1))::BIGINT AS expected_bar_count
FROM wanted w
LEFT JOIN bars_1m b ON b.instrument_id = w.instrument_id AND b.trading_date_ct_int = w.trading_date_ct_int
    AND if(first_minute > last_minute, ct_minute_of_day >= first_minute OR ct_minute_of_day <= last_minute,
           ct_minute_of_day BETWEEN first_minute AND last_minute)
GROUP BY window_key, w.instrument_id, w.trading_date_ct_int, first_minute, last_minute
