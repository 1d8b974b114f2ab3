WITH held AS (
    SELECT instrument_id, symbol, min(trading_date_ct_int) AS first_trading_date,
        max(trading_date_ct_int) AS last_trading_date,
        count(DISTINCT trading_date_ct_int) AS day_count, coalesce(sum(bar_count_1m), 0)::BIGINT AS bar_count,
        count(bucket_start_utc) AS bucket_count, avg(is_complete) AS complete_bucket_share
    FROM instruments LEFT JOIN {{bars_30m}} USING (instrument_id)
    GROUP BY ALL
)
SELECT held.*, import_id AS last_import_id, started_at_utc AS last_import_started_at_utc, status AS last_import_status
FROM held LEFT JOIN {{latest_import}} USING (instrument_id)
