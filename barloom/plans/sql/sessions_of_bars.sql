-- The overnight and regular sessions of a relation named bars.
SELECT instrument_id, trading_date_ct_int, if(ct_minute_of_day BETWEEN 510 AND 959, 'RTH', 'ON') AS session,
    first(open ORDER BY ts_start_utc) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts_start_utc) AS close,
    sum(volume)::BIGINT AS volume, sum(trades_count)::BIGINT AS trades_count, count(*) AS bar_count
FROM bars
WHERE ct_minute_of_day NOT BETWEEN 960 AND 1019
GROUP BY ALL
