WITH days AS (
    SELECT DISTINCT instrument_id, trading_date_ct_int,
        try(make_date(trading_date_ct_int // 10000, trading_date_ct_int // 100 % 100, trading_date_ct_int % 100)) AS day
    FROM bars_1m
    WHERE year(day) BETWEEN 1 AND 9999
), weekdays AS (
    SELECT instrument_id, strftime(day, '%Y%m%d')::INT AS trading_date_ct_int
    FROM (SELECT instrument_id,
        unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM days GROUP BY instrument_id)
    WHERE isodow(day) <= 5
)
SELECT *,
    (SELECT max(d.trading_date_ct_int) FROM days d
     WHERE d.instrument_id = w.instrument_id AND d.trading_date_ct_int < w.trading_date_ct_int) AS prev_trading_date,
    (SELECT min(d.trading_date_ct_int) FROM days d
     WHERE d.instrument_id = w.instrument_id AND d.trading_date_ct_int > w.trading_date_ct_int) AS next_trading_date,
    (SELECT count(*) FROM days d WHERE d.trading_date_ct_int = w.trading_date_ct_int) AS instruments_trading
FROM weekdays w
ANTI JOIN days USING (instrument_id, trading_date_ct_int)
ANTI JOIN (FROM market_calendar WHERE day_kind = 'holiday') USING (trading_date_ct_int)
