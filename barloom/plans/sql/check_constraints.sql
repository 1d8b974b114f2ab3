WITH bars AS (
    SELECT 'staged_bars' AS source, * FROM staged_bars UNION ALL BY NAME SELECT 'bars_1m' AS source, * FROM bars_1m
)
SELECT table_name,
    unnest(['required_columns', 'minute_range', 'volume_non_negative', 'trades_non_negative', 'high_ge_low']) AS rule,
    count(source) AS rows_checked,
    unnest([
        count(source) FILTER (list_count([instrument_id, ts_start_utc, trading_date_ct_int, ct_minute_of_day,
                                          open, high, low, close, volume, trades_count]) < 10),
        count(*) FILTER (ct_minute_of_day NOT BETWEEN 0 AND 1439), count(*) FILTER (volume < 0),
        count(*) FILTER (trades_count < 0), count(*) FILTER (high < low)]) AS violations
FROM (VALUES ('staged_bars'), ('bars_1m')) AS tables (table_name) LEFT JOIN bars ON source = table_name
GROUP BY table_name
UNION ALL
SELECT 'imports', unnest(['merge_policy_known', 'status_known']), count(*),
    unnest([count(*) FILTER (merge_policy NOT IN ('skip', 'overwrite')),
        count(*) FILTER (status NOT IN ('success', 'failed'))])
FROM imports
UNION ALL
SELECT 'bars_30m', unnest(['bar_count_range', 'minute_range']), count(*),
    unnest([count(*) FILTER (bar_count_1m > 30), count(*) FILTER (bucket_ct_minute_of_day NOT BETWEEN 0 AND 1439)])
FROM {{bars_30m}}
