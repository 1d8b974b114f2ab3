SELECT n AS interval_minutes, instrument_id, min(ts_start_utc) AS bucket_start_utc, trading_date_ct_int,
    ct_minute_of_day // n * n AS bucket_ct_minute_of_day, first(open ORDER BY ts_start_utc) AS open, max(high) AS high,
    min(low) AS low, last(close ORDER BY ts_start_utc) AS close, sum(volume)::BIGINT AS volume,
    sum(trades_count)::BIGINT AS trades_count, count(*)::INT AS bar_count_1m, (count(*) = n)::INT AS is_complete
FROM (SELECT *, unnest([5, 60]) AS n FROM bars_1m)
GROUP BY n, instrument_id, trading_date_ct_int, bucket_ct_minute_of_day, floor(ts_start_utc / 60) - ct_minute_of_day % n
