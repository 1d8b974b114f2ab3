-- Per day, the bar counts and prices of regular hours (x), the night (y) and the first regular hour.
SELECT instrument_id, trading_date_ct_int,
    count(*) FILTER (regular) AS x_bars, max(high) FILTER (regular) AS x_high, min(low) FILTER (regular) AS x_low,
    arg_min(open, ts_start_utc) FILTER (regular) AS x_open, arg_max(close, ts_start_utc) FILTER (regular) AS x_close,
    count(*) FILTER (night) AS y_bars, max(high) FILTER (night) AS y_high, min(low) FILTER (night) AS y_low,
    count(*) FILTER (early) AS hour_bars, max(high) FILTER (early) AS hour_high, min(low) FILTER (early) AS hour_low
FROM (
    SELECT *, ct_minute_of_day BETWEEN 510 AND 959 AS regular, ct_minute_of_day NOT BETWEEN 510 AND 1019 AS night,
        ct_minute_of_day BETWEEN 510 AND 569 AS early
    FROM bars_1m
)
GROUP BY ALL
