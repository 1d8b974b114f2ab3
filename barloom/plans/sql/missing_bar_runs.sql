WITH minutes AS (
    SELECT *, ((1020 + place) % 1440)::INT AS ct_minute_of_day, if(place < 930, 'ON', 'RTH') AS session
    FROM (SELECT *, unnest(range(1380)) AS place FROM (SELECT DISTINCT instrument_id, trading_date_ct_int FROM bars_1m))
), missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY instrument_id, trading_date_ct_int ORDER BY place) AS run
    FROM minutes ANTI JOIN bars_1m USING (instrument_id, trading_date_ct_int, ct_minute_of_day)
)
SELECT instrument_id, trading_date_ct_int, session, arg_min(ct_minute_of_day, place) AS first_minute_ct,
    arg_max(ct_minute_of_day, place) AS last_minute_ct, count(*)::INT AS missing_minutes
FROM missing
GROUP BY instrument_id, trading_date_ct_int, session, run
