WITH slots AS (
    SELECT instrument_id, count(DISTINCT trading_date_ct_int) AS days,
        unnest(range(0, 1440, 30))::INT AS bucket_ct_minute_of_day
    FROM bars_1m
    GROUP BY instrument_id
)
SELECT instrument_id, bucket_ct_minute_of_day, count(*) FILTER (bar_count_1m = 30) AS complete_buckets,
    count(*) FILTER (bar_count_1m != 30) AS partial_buckets, days - count(DISTINCT trading_date_ct_int) AS absent_days,
    complete_buckets / (complete_buckets + partial_buckets + absent_days) AS complete_share
FROM slots LEFT JOIN {{bars_30m}} USING (instrument_id, bucket_ct_minute_of_day)
GROUP BY instrument_id, bucket_ct_minute_of_day, days
