WITH copies (table_name, key_name, n) AS (
    SELECT 'instruments', 'instrument_id', count(*) FROM instruments GROUP BY instrument_id
    UNION ALL SELECT 'instruments', 'symbol', count(*) FROM instruments GROUP BY symbol
    UNION ALL SELECT 'imports', 'import_id', count(*) FROM imports GROUP BY import_id
    UNION ALL SELECT 'bars_1m', 'bar_key', count(*) FROM bars_1m GROUP BY instrument_id, ts_start_utc
    UNION ALL SELECT 'staged_bars', 'bar_key', count(*) FROM staged_bars
        WHERE instrument_id IS NOT NULL AND ts_start_utc IS NOT NULL GROUP BY instrument_id, ts_start_utc
), checks (table_name, key_name) AS (
    VALUES ('instruments', 'instrument_id'), ('instruments', 'symbol'), ('imports', 'import_id'),
        ('bars_1m', 'bar_key'), ('staged_bars', 'bar_key')
)
SELECT table_name, key_name, coalesce(sum(n), 0)::BIGINT AS rows_checked, count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_copies
FROM checks LEFT JOIN copies USING (table_name, key_name)
GROUP BY ALL
